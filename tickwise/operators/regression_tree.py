"""A regression tree whose splits are exact: every midpoint between two neighbouring values is tried.

Distinct values are counted and spread by range, so a measure with many values spans many tasks, and
running sums over those ranges give both sides of every possible split at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.stats import unpivot
from tickwise.session import cut_lineage

TREE_SCHEMA = "node int, column_name string, threshold double"
SAME = 1e-12
"""Relative difference up to which two sums count as equal."""


def _possible_splits(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``_node, column_name, threshold, explained``: the sum of (side total)² / (side size) of every split of every node.

    What a split leaves of the squared error is the node's sum of squares less this number.
    """
    group = ["_node", "column_name"]
    counted = unpivot(rows, measures, ["_node", "_y"]).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_s"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # bounds come from a sample, so the ranges are fixed once for both uses below
    ranged = cut_lineage(counted.repartitionByRange(tasks, *group, "value").withColumn("_range", F.spark_partition_id()))
    node, inside = Window.partitionBy(*group), Window.partitionBy("_range", *group).orderBy("value")
    ranges = ranged.groupBy("_range", *group).agg(F.sum("_n").alias("_rn"), F.sum("_s").alias("_rs"), F.min("value").alias("_first"))
    along = node.orderBy("_range")
    ranges = ranges.select(
        "_range", *group, F.lead("_first").over(along).alias("_following"), (F.sum("_rn").over(along) - F.col("_rn")).alias("_n0"),
        (F.sum("_rs").over(along) - F.col("_rs")).alias("_s0"), F.sum("_rn").over(node).alias("_all_n"), F.sum("_rs").over(node).alias("_all_s"))
    sides = ranged.join(ranges, ["_range", *group]).select(
        *group, "value", F.coalesce(F.lead("value").over(inside), "_following").alias("_next"), "_all_n", "_all_s",
        (F.col("_n0") + F.sum("_n").over(inside)).alias("_left_n"), (F.col("_s0") + F.sum("_s").over(inside)).alias("_left_s")).filter("_next is not null")
    middle = F.col("value") + (F.col("_next") - F.col("value")) / 2
    right_n, right_s = F.col("_all_n") - F.col("_left_n"), F.col("_all_s") - F.col("_left_s")
    return sides.select(
        *group, F.when(middle < F.col("_next"), middle).otherwise(F.col("value")).alias("threshold"),
        (F.col("_left_s") ** 2 / F.col("_left_n") + right_s ** 2 / right_n).alias("explained"), (F.col("_all_s") ** 2 / F.col("_all_n")).alias("unsplit"))


def _best_splits(rows: DataFrame, measures: Sequence[str]) -> list:
    """The best split of each node that has one; equally good ones go to the earlier measure, then to the smaller threshold."""
    splits = cut_lineage(_possible_splits(rows, measures).filter(F.col("explained") > F.col("unsplit") + SAME * F.abs("explained")))
    most = splits.groupBy("_node").agg(F.max("explained").alias("most"))
    place = F.array_position(F.array(*map(F.lit, measures)), F.col("column_name"))
    return (splits.join(most, "_node").filter(F.col("explained") >= F.col("most") * (1 - SAME))
            .groupBy("_node").agg(F.min(F.struct(place.alias("place"), "threshold", "column_name")).alias("s"))
            .select(F.col("_node").alias("node"), "s.column_name", "s.threshold").collect())


def regression_tree(rows: DataFrame, measures: Sequence[str], target: str, depth: int = 2) -> DataFrame:
    """``node, column_name, threshold, n, value, sse``: the tree that splits ``target`` by least squares.

    Node 1 is the root; node i sends rows with values up to its threshold to node 2i and others to 2i + 1.
    A leaf has no measure and threshold.  ``value`` is the node's mean target and ``sse`` the squared error
    around it.  Rows need every measure and the target.  An empty table gives no nodes.
    """
    node = F.col("_node")
    rows = rows.select(F.lit(1).alias("_node"), F.col(target).cast("double").alias("_y"), *measures)
    found = []
    for level in range(depth):
        splits = _best_splits(rows.filter(node >= 1 << level), measures)  # at most 2 ** level rows
        found += splits
        goes_to = node
        for s in splits:
            goes_to = F.when(node == s.node, 2 * s.node + (F.col(f"`{s.column_name}`") > s.threshold).cast("int")).otherwise(goes_to)
        rows = rows.withColumn("_node", goes_to)
    ends = rows.groupBy("_node").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"), F.sum(F.col("_y") ** 2).alias("q"))
    above = F.filter(F.array(*[F.shiftright("_node", up) for up in range(depth + 1)]), lambda n: n > 0)
    nodes = ends.select(F.explode(above).alias("node"), "n", "s", "q").groupBy("node").agg(*[F.sum(c).alias(c) for c in "nsq"])
    splits = rows.sparkSession.createDataFrame([tuple(s) for s in found], TREE_SCHEMA)
    return nodes.join(F.broadcast(splits), "node", "left").select(
        "node", "column_name", "threshold", "n", (F.col("s") / F.col("n")).alias("value"),
        F.greatest(F.col("q") - F.col("s") ** 2 / F.col("n"), F.lit(0.0)).alias("sse"))
