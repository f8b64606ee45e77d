"""Draws documents that look like a target text collection, by importance resampling of hashed word runs.

A document weighs more, the commoner its words are in the target than in the corpus.  Adding Gumbel noise
to the weights and keeping the highest sums draws without replacement in proportion to the weights.

Corpora repeat many lines.  To count a corpus, texts are cut at line feeds and each distinct line's
features are counted once, times its occurrences; runs of words that cross lines are added from the
documents.  A document's own weight is summed where its text is read, which is cheaper than sending the
weights of lines back to their documents.
"""

from __future__ import annotations

import math
import string
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import read
from tickwise.session import cut_lineage

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters (lower-cased) and characters beyond ASCII; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NO_WORD), "")


def _runs(found: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` neighbouring words, joined by a space."""
    def of(n: int) -> Column:
        starts = F.when(F.size(found) >= n, F.sequence(F.lit(1), F.size(found) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat_ws(" ", F.slice(found, i, n)))

    return F.concat(found, *map(of, range(2, longest + 1))) if longest > 1 else found


def _crossing_runs(text: Column, longest: int) -> Column:
    """The runs of up to ``longest`` words that start on one line and end on another."""
    placed = F.flatten(F.transform(F.split(text, "\n"), lambda line, n: F.transform(words(line), lambda w: F.struct(w.alias("word"), n.alias("line")))))

    def of(n: int) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.greatest(F.size(placed) - n + 1, F.lit(1))), lambda i: F.slice(placed, i, n))
        crossing = F.filter(windows, lambda w: (F.size(w) == n) & (F.get(w, F.lit(0))["line"] != F.get(w, F.lit(n - 1))["line"]))
        return F.transform(crossing, lambda w: F.concat_ws(" ", w["word"]))

    return F.concat(*map(of, range(2, longest + 1)))


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = 10_000) -> list[int]:
    """How many features of all texts fall in each bucket."""
    text = F.col(text_col)
    lines = texts.select(F.explode(F.split(text, "\n")).alias("line")).filter("line != ''").groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    features = lines.select(F.explode(_runs(words(F.col("line")), longest)).alias("feature"), "n")
    if longest > 1:
        features = features.unionAll(texts.select(F.explode(_crossing_runs(text, longest)).alias("feature"), F.lit(1).cast("long").alias("n")))
    counts = dict(features.groupBy((F.crc32("feature") % buckets).alias("bucket")).agg(F.sum("n")).collect())  # at most one row a bucket
    return [counts.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """How much commoner each bucket is in the target: 1,000 times the logarithm of the smoothed ratio, rounded down."""
    size, all_corpus, all_target = len(corpus), sum(corpus), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size)))) for s, t in zip(corpus, target)]


def score(docs: DataFrame, gains: list[int], longest: int = 1, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document.

    The weight is the mean gain of its features, rounded down, or 0 without any.  The noise depends on
    the seed and the document's id alone, so rows that share an id share it; a NULL id counts as empty.
    """
    doc_id = F.col(id_col).cast("long")
    found = docs.select(doc_id.alias("doc_id"), words(F.col(text_col)).alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), _runs(F.col("words"), longest).alias("features"))
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    total = F.aggregate("features", F.lit(0).cast("long"), lambda s, f: s + F.get(table, (F.crc32(f) % len(gains)).cast("int")))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(2.0 ** 32))))
    n = F.size("features").cast("long")
    return (found.select("doc_id", "n_words", n.alias("n_features"), F.when(n > 0, F.floor(total / n)).otherwise(0).alias("weight"))
            .withColumn("score", F.col("weight") + noise))


def draw(scored: DataFrame, percent: int = 10, min_words: int = 20) -> DataFrame:
    """Add ``rank`` to the given share of documents with at least ``min_words`` words: 1 for the highest score; NULL elsewhere.

    Ties go to the smaller id, a NULL id first.  Scores are whole numbers within some 100,000 of 0, so
    their counts fit the driver at any size, and only documents of equal score need sorting.
    """
    eligible = F.col("n_words") >= min_words
    counts = sorted(scored.filter(eligible).groupBy("score").count().collect(), reverse=True)
    wanted = sum(n for _, n in counts) * percent // 100
    before = [(s, b) for (s, _), b in zip(counts, accumulate((n for _, n in counts), initial=0)) if b < wanted]
    above = scored.sparkSession.createDataFrame(before, "score long, before long")
    placed = scored.join(F.broadcast(above.withColumnRenamed("score", "drawn")), eligible & (F.col("score") == F.col("drawn")), "left")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.filter("before is not null").withColumn("rank", place)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(placed.filter("before is null").withColumn("rank", F.lit(None).cast("long"))).drop("drawn", "before")


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score every document of ``docs`` by its likeness to the texts of ``target`` and rank the drawn ones.

    Features are runs of 1 to ``longest`` words, hashed into ``buckets``.  NULL and empty texts have none.
    """
    gains = bucket_gains(bucket_counts(docs, "text", longest, buckets), bucket_counts(target, "text", longest, buckets))
    return draw(cut_lineage(score(docs, gains, longest, seed)), percent, min_words)


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth drawn."""
    drawn = resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
