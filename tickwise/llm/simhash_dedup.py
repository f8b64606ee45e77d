"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A document's fingerprint has 64 bits; documents whose fingerprints differ in few bits are linked.
The search splits the bits into parts.  If two fingerprints differ in at most ``r`` bits and the
parts' thresholds ``t`` satisfy ``sum(t + 1) = r + 1``, then some part differs in at most its own
``t`` bits.  Bits that vary together share a part, and dynamic programming picks the thresholds
(and the number of parts) that should compare the fewest fingerprints in the tables at hand.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import free_name, map_batches, map_stream, read
from tickwise.llm.components import connected_components
from tickwise.session import cut_lineage

BITS = 64
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_CHUNK = 1 << 16


def simhash(text: str | None, words: int = 3) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text with fewer than
    ``words`` words is one shingle; a text without any, or NULL, gives zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(parts))
    starts, ends = starts[:len(parts) - k + 1], ends[k - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_digest
    for i in range(0, len(starts), _CHUNK):
        spans = zip(starts[i:i + _CHUNK].tolist(), ends[i:i + _CHUNK].tolist())
        hashes = b"".join([digest(line[a:b], SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) for every row."""
    return map_batches(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
        lambda b: {"doc_id": b["doc_id"], "fingerprint": [simhash(t, words) for t in b["text"]]},
        "doc_id bigint, fingerprint bigint")


def _bit_counts(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How often each pair of bits is set together, and the number of fingerprints."""
    def count(batches):
        total = np.zeros((BITS, BITS), np.int64)
        for b in batches:
            bits = np.unpackbits(np.array(b["fingerprint"], ">i8").view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield {"cell": np.arange(BITS * BITS), "n": total.ravel()}

    cells = map_stream(prints.select("fingerprint"), count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n"))
    together = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        together[cell] = n
    return together.reshape(BITS, BITS), prints.count()


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bit positions into ``parts`` groups of near-equal size whose members vary together."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs((together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for g in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - g)
        members = [max(free, key=lambda b: (corr[b, sorted(free)].sum(), -b))]
        free.discard(members[0])
        while len(members) < size:
            b = max(free, key=lambda x: (corr[x, members].sum(), -x))
            members.append(b)
            free.discard(b)
        groups.append(sorted(members))
    return groups


def plan_parts(together: np.ndarray, n: int, radius: int) -> list[tuple[list[int], int]]:
    """The cheapest ``(bits, threshold)`` parts that find every pair within ``radius`` bits.

    The cost of a part is its probes plus the fingerprints they should meet, from the measured
    share of ones in each bit.  A threshold of -1 leaves the part out.
    """
    p = np.diag(together) / max(n, 1)
    best_cost, best = np.inf, []
    for parts in range(1, radius + 2):
        groups = group_bits(together, n, parts)
        table = {0: (0.0, [])}
        for bits in groups:
            differ = np.array([1.0])
            for q in 2 * p[bits] * (1 - p[bits]):
                differ = np.convolve(differ, [1 - q, q])
            grown = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, min(radius, len(bits))):
                    if used + t + 1 > radius + 1:
                        break
                    probes = n * sum(comb(len(bits), i) for i in range(t + 1))
                    total = cost + 20 * probes + n * n * differ[:t + 1].sum()
                    if total < grown.get(used + t + 1, (np.inf,))[0]:
                        grown[used + t + 1] = (total, [*chosen, (bits, t)])
            table = grown
        if radius + 1 in table and table[radius + 1][0] < best_cost:
            best_cost, best = table[radius + 1]
    return [(bits, t) for bits, t in best if t >= 0]


def _mask(bits) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``a, b`` with ``a < b`` for all distinct fingerprints that differ in 1 to ``radius`` bits.

    ``prints`` holds each fingerprint once, so copies add no pairs, and a fingerprint has no more
    partners than the ball of ``radius`` bits around it has points.
    """
    together, n = _bit_counts(prints)
    found = None
    for bits, t in plan_parts(together, n, radius):
        key = F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)))
        flips = [_mask(c) for i in range(t + 1) for c in combinations(bits, i)]
        probe = prints.select(F.col("fingerprint").alias("a"), key.alias("key"))
        if len(flips) > 1:
            flip = F.explode(F.from_json(F.lit(str(flips)), "array<bigint>"))
            probe = probe.select("a", "key", flip.alias("flip")).select("a", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
        pairs = (probe.join(prints.select(F.col("fingerprint").alias("b"), key.alias("key")), "key")
                 .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
                 .select("a", "b"))
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, root, component_id`` per row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``radius`` bits; ``component_id`` is
    the smallest id reachable over links and ``root`` the smallest fingerprint.  NULL and wordless
    texts share fingerprint zero and are linked like any other.  Repeated rows stay.  A NULL id
    never becomes a component id unless its whole component has none.
    """
    prints = cut_lineage(fingerprints(docs, words, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_pairs(distinct, radius), "a", "b")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").drop("first"), "fingerprint").select(
        "doc_id", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Where several rows of a group share that id, any one of them stays.  Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, words, radius, id_col, text_col)
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    key, n, mark, root = (free_name(docs, c) for c in ("kept_id", "kept_rows", "kept_mark", "kept_root"))
    # an id that represents one group may also stand on a copy in another, so all its rows count
    ids = cut_lineage(groups.groupBy(F.col("doc_id").alias(key)).agg(
        F.count("*").alias(n), F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(mark)).where(F.col(mark)).drop(mark))
    rows = docs.join(ids, F.col(id_col).cast("long").eqNullSafe(F.col(key)))
    if ids.where(F.col(n) > 1).isEmpty():
        return rows.select(docs.columns)
    simhashed = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, words)), "long")
    roots = chosen.select(F.col("doc_id").alias(key), F.col("fingerprint").alias(mark), F.col("root").alias(root)).distinct()
    repeated = rows.where(F.col(n) > 1).drop(key, n).withColumn(mark, simhashed(text_col)).alias("r").join(
        roots.alias("g"), F.col(id_col).cast("long").eqNullSafe(F.col(key)) & (F.col(f"r.{mark}") == F.col(f"g.{mark}")))
    return rows.where(F.col(n) == 1).select(docs.columns).unionByName(
        repeated.dropDuplicates([id_col, root]).select(docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
