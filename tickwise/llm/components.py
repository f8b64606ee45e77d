"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node of ``links``; ``root`` is the smallest node of its component.

    Each pass points every node's larger neighbours, then its smaller ones, at the smallest node it
    knows of.  The table never holds more links than it began with, no neighbour list is ever
    gathered, and the number of passes grows with the logarithm of the longest chain.  Each pass is
    a reliable checkpoint, so a lost executor costs one pass at most.  An empty table gives none.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where("u <> v").distinct())
    edges, before = cut_lineage(edges), None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        pointed = edges.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                              F.col("m").alias("v"))
        edges = cut_lineage(pointed.unionByName(low.withColumnRenamed("m", "v")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
