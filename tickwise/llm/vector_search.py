"""Exact nearest neighbours by inner product, with a vector-approximation file.

Vectors are packed into blocks.  Next to its exact integers, a block has each component's cell on a
grid of 16 steps.  A scan of the cells bounds every score from both sides; exact vectors are then
read in the order of their bounds until no unread one can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import map_stream, read

CELLS = 16
_BLOCK = "dim int, ids binary, exact binary, cells binary, low binary, step binary"


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _narrow(exact: np.ndarray) -> bytes:
    """Whole numbers in 16 bits each if all of them fit, else in 64."""
    return exact.astype(np.int16 if np.abs(exact).max(initial=0) < 1 << 15 else np.int64).tobytes()


def _wide(data: bytes, rows: int, dim: int) -> np.ndarray:
    return np.frombuffer(data, np.int16 if len(data) == 2 * rows * dim else np.int64).reshape(rows, dim).astype(np.int64)


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length; components become ``floor(256 * x)``."""
    def pack(batches):
        for b in batches:
            sizes = np.fromiter(map(len, b["vector"]), np.int64, len(b["vector"]))
            for dim in np.unique(sizes).tolist():
                members = np.flatnonzero(sizes == dim)
                for i in range(0, len(members), rows):
                    part = members[i:i + rows]
                    exact = np.floor(256 * np.array([b["vector"][j] for j in part], np.float64).reshape(len(part), dim))
                    low = exact.min(0)
                    step = np.maximum((exact.max(0) - low) / CELLS, 1e-9)
                    cells = np.minimum((exact - low) / step, CELLS - 1).astype(np.uint8)
                    ids = np.array([b["vec_id"][j] for j in part], np.int64)
                    yield {"dim": [dim], "ids": [ids.tobytes()], "exact": [_narrow(exact)], "cells": [cells.tobytes()],
                           "low": [low.tobytes()], "step": [step.tobytes()]}

    return map_stream(vectors, pack, _BLOCK)


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, exact: np.ndarray, guess: np.ndarray, error: float, k: int) -> list[tuple[int, int]]:
    """``(score, id)`` of the query's best ``k`` rows; ``guess`` is off by ``error`` at most."""
    order = np.argsort(-guess, kind="stable")
    order = order[ids[order] != own]
    best: list[tuple[int, int]] = []
    at, size = 0, 4 * k
    while at < len(order) and (len(best) < k or guess[order[at]] + error >= -best[-1][0]):
        part = order[at:at + size]
        best = sorted(best + list(zip((-(exact[part] @ query)).tolist(), ids[part].tolist())))[:k]
        at, size = at + size, 2 * size
    return [(-s, i) for s, i in best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products of each query.

    Components count as ``floor(256 * x)``; products must stay below 2**63.  Equal scores go to the
    smaller id.  Rows with the query's id are its own and no candidates; only vectors of its length
    are.  NULL vectors and vectors with a NULL or non-finite component take no part.  A query id that
    occurs several times is asked once, with its smallest vector.
    """
    named = [F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")]
    all_rows = vectors.select(*named).where(_usable("vector") & F.col("vec_id").isNotNull())
    asked = queries.select(*named).where(_usable("vector") & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # every query block meets every data block once; the slots spread those meetings over tasks
    slots = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    data = _packed(all_rows, block_rows).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    ask = _packed(asked, block_rows // 4).select("dim", F.col("ids").alias("q_ids"), F.col("exact").alias("q_exact"),
                                                 F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"))

    def search(batches):
        for b in batches:
            for n in range(len(b["dim"])):
                dim = b["dim"][n]
                ids, q_ids = (np.frombuffer(b[c][n], np.int64) for c in ("ids", "q_ids"))
                exact, asked = _wide(b["exact"][n], len(ids), dim), _wide(b["q_exact"][n], len(q_ids), dim)
                low, step = (np.frombuffer(b[c][n]) for c in ("low", "step"))
                cells = np.frombuffer(b["cells"][n], np.uint8).reshape(len(ids), dim)
                guesses = (asked * step) @ cells.T.astype(np.float64) + (asked @ (low + step / 2))[:, None]
                errors = np.abs(asked) @ (step / 2) * (1 + 1e-9) + 1
                out = {"query_id": [], "vec_id": [], "score": []}
                for q, own, guess, error in zip(asked, q_ids.tolist(), guesses, errors):
                    for score, i in best_in_block(q, own, ids, exact, guess, error, k):
                        out["query_id"].append(own)
                        out["vec_id"].append(i)
                        out["score"].append(score)
                yield out

    # the queries' copies for all slots can outgrow the driver, so they are sorted and merged rather than broadcast
    data, ask = (side.repartition(slots, "dim", "slot") for side in (data, ask))
    found = map_stream(data.join(ask.hint("merge"), ["dim", "slot"]).drop("slot"), search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
