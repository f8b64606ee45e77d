"""Finds benchmark passages in documents, with DataFrame functions alone.

Every stretch of a document that has an item's length and could resemble one becomes a window.
A window's SimHash is looked up in an index of the items' SimHashes: the 64 bits form four blocks,
and of two fingerprints within ``radius`` bits at least one block differs in ``radius // 4`` bits or
fewer, so the index holds each block with all such changes.  The pairs that it returns are settled
by their exact weighted shingle similarity.

Windows are laid only where a document shares a shingle with some item; elsewhere the similarity is
zero and no fingerprint needs computing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import free_name, read
from tickwise.session import cut_lineage

BLOCKS = 4
WIDTH = 64 // BLOCKS
BROADCAST_SHINGLES = 2_000_000
"""Benchmark shingles up to this many (about 100 MB) are broadcast; more are joined by a shuffle."""

BROADCAST_IDS = 1_000_000
"""Ids of found documents up to this many (about 30 MB) are broadcast; more are joined by a shuffle."""

PART = 64
"""Places of a text that are hashed together; a row carries no more words than these need."""


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _hash_at(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(size)))


def _shingles(words: Column, size: int) -> Column:
    """Sorted shingles of a word list, repeats included; fewer words than ``size`` are one."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    return F.array_sort(F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.array_join(F.slice(words, i, size), " ")))


def _numbered(sorted_shingles: Column) -> Column:
    """Each shingle with its occurrence number, so that set operations count repeats."""
    return F.transform(sorted_shingles, lambda s, i: F.concat_ws("#", s, i + 1 - F.call_function("array_position", sorted_shingles, s)))


def _simhash(shingles: str) -> Column:
    """64-bit SimHash of an array column of shingles.

    Sixteen sums of four 16-bit counters each count the ones in all bit positions.
    """
    ones = "aggregate(hashes, 0L, (total, h) -> total + (shiftrightunsigned(h, j) & 281479271743489L))"
    fields = " + ".join(f"if(2 * (shiftrightunsigned(counts, {16 * f}) & 65535L) > size(hashes), {1 << 16 * f}L, 0L)" for f in range(4))
    return F.expr(f"""
        transform(array(transform({shingles}, s -> xxhash64(s))), hashes ->
            aggregate(transform(transform(sequence(0, 15), j -> {ones}), (counts, j) -> shiftleft({fields}, j)),
                      0L, (print, x) -> print | x))[0]""")


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint's blocks, each with its number in the bits above it."""
    return F.array(*(F.shiftrightunsigned(fingerprint, WIDTH * b).bitwiseAND(F.lit((1 << WIDTH) - 1)) + F.lit(b << WIDTH)
                     for b in range(BLOCKS)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, words: int = 5, radius: int = 19,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, start_word, n_words, distance, similarity``: each item's best window per document.

    Similarity is the weighted Jaccard index of ``words``-word shingles, weighted by how often each
    occurs, over lower-case letters and digits.  A text of fewer words is one shingle.  NULL texts and
    texts without words match nothing; repeated rows count once.  Among equally similar windows the
    first one is reported.

    A fingerprint finds its likes by chance: at a similarity of exactly 0.8, about 0.09 % of the pairs
    differ in more than 19 bits and are missed; above it, fewer are.
    """
    items = benchmark.select(F.col("item_id"), _words(F.col("text")).alias("words")).where("size(words) > 0").withColumn(
        "shingles", _shingles(F.col("words"), words))
    at = F.col("at")
    anchors = items.select("words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - words, F.lit(0)))).alias("at")).select(
        _hash_at(F.col("words"), at, words).alias("anchor"), at.alias("offset"), F.size("words").alias("length"),
        F.when(at > 0, _hash_at(F.col("words"), at - 1, words)).alias("before")).distinct()
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), _words(F.col(text_col)).alias("words"))
    # each part of a text holds the word before its first place, if any, and the end of its last shingle
    last = F.greatest(F.size("words") - words, F.lit(0))
    parts = F.transform(F.sequence(F.lit(0), last, F.lit(PART)), lambda first: F.struct(
        first.alias("first"), F.least(last - first, F.lit(PART - 1)).alias("more"), F.least(first, F.lit(1)).alias("ahead"),
        F.slice("words", F.greatest(first, F.lit(1)), PART + words).alias("part")))
    # the outer forms keep Spark from evaluating the texts' words a second time in a filter of its own
    split = texts.select("doc_id", "text_hash", F.explode_outer(parts).alias("p")).select("doc_id", "text_hash", "p.*").where("size(part) > 0")
    place = F.col("place") + F.col("ahead")
    own = split.select("*", F.explode_outer(F.sequence(F.lit(0), "more")).alias("place")).select(
        "doc_id", "text_hash", (F.col("first") + F.col("place")).alias("at"), _hash_at(F.col("part"), place, words).alias("anchor"),
        F.when(place > 0, _hash_at(F.col("part"), place - 1, words)).alias("own_before"))
    start = at - F.col("offset")  # before the text where an item's beginning is missing
    # only positions and hashes meet the items, so that a long text isn't copied for each of its words
    places = cut_lineage(
        own.join(anchors, "anchor")
        # the shingle before continues the same window, which it has already laid
        .where(F.col("before").isNull() | (at == 0) | (F.col("before") != F.col("own_before")))
        .select("doc_id", "text_hash", F.greatest(start, F.lit(0)).alias("start_word"),
                (F.col("length") + F.least(start, F.lit(0))).alias("length")).distinct())
    found = places.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    if places.count() <= BROADCAST_IDS:
        found = F.broadcast(found)
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    texts = texts.join(found, same, "left_semi").withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    windows = (places.join(texts, same).select("doc_id", "start_word", F.slice("words", F.col("start_word") + 1, F.col("length")).alias("words"))
               .select("doc_id", "start_word", F.size("words").alias("n_words"), _shingles(F.col("words"), words).alias("shingles")).distinct())

    flips = [sum(1 << b for b in c) for i in range(radius // BLOCKS + 1) for c in combinations(range(WIDTH), i)]
    index = (items.select("item_id", F.col("shingles").alias("item_shingles"), _simhash("shingles").alias("item_print"))
             .withColumn("item_shingles", _numbered(F.col("item_shingles"))))
    index = cut_lineage(index)
    entries = index.select("item_id", "item_print", F.explode(_blocks(F.col("item_print"))).alias("block")).select(
        "item_id", "item_print", F.explode(F.from_json(F.lit(str(flips)), "array<bigint>")).alias("flip"), "block").select(
        "item_id", "item_print", F.col("block").bitwiseXOR(F.col("flip")).alias("block"))
    printed = cut_lineage(windows.withColumn("print", _simhash("shingles")))  # several expressions below read each print
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    candidates = (printed.withColumn("block", F.explode(_blocks(F.col("print")))).join(entries, "block")
                  .withColumn("distance", distance).where(F.col("distance") <= radius).drop("block", "item_print", "print").distinct())
    own, other = _numbered(F.col("shingles")), F.col("item_shingles")
    shared = F.size(F.array_intersect(own, other))
    verified = candidates.join(index.drop("item_print"), "item_id").withColumn(
        "similarity", shared / (F.size("shingles") + F.size(other) - shared)).where(F.col("similarity") >= similarity)
    best = verified.groupBy("doc_id", "item_id").agg(F.min(F.struct(
        (-F.col("similarity")).alias("worst"), "start_word", "n_words", "distance")).alias("b"))
    return best.select("doc_id", "item_id", "b.start_word", "b.n_words", "b.distance", (-F.col("b.worst")).alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, words: int = 5, radius: int = 19,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns are unchanged."""
    key = free_name(docs, "found_id")
    found = benchmark_matches(docs, benchmark, similarity, words, radius, id_col, text_col).select(
        F.col("doc_id").alias(key)).distinct()
    found = cut_lineage(found)
    if found.count() <= BROADCAST_IDS:
        found = F.broadcast(found)
    return docs.join(found, F.col(id_col).eqNullSafe(F.col(key)), "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
