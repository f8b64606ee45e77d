"""Landing and persistence jobs: the bar table, extract report, snapshots, feature and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feats
from tickwise.operators import trades as tr
from tickwise.session import new_table_path, table_path
from tickwise.sources import bars as bar_source
from tickwise.sources import snapshots, store
from tickwise.plans import trading


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed extracts as one bar per ticker and date, written partitioned by ticker."""
    return bar_source.clean_bars(spark, data_dir)


def bar_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: lines, repeats, gaps, bars won and date span."""
    return bar_source.bar_extract_report(spark, data_dir)


def write_bar_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CSV snapshot per ticker; returns per ticker the rows written and the first and last dates."""
    path = new_table_path(spark, "bar_snapshots", data_dir)
    snapshots.write_snapshots(bar_source.bars(spark, data_dir), path)
    back = snapshots.read_snapshots(spark, path)
    return back.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"),
                                      F.max("ts").alias("last_ts"))


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bar table after merging every extract that it doesn't hold yet."""
    return store.upsert_bars(spark, data_dir)


def feature_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flag score rows, replacing those whose bars were revised, and read the table back."""
    rows = feats.six_flags(bar_source.bars(spark, data_dir)).select("ticker", "ts", "rules_binary_features_sum")
    return store.upsert_rows(spark, rows, table_path(spark, "feature_flags", data_dir), ["ticker", "ts"])


def append_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this run's best and worst scores per ticker to the report table, tagged with the run's range.

    Reports over other ranges stay stored; the rows of this run are returned.
    """
    bw = trading.best_worst_score(spark, data_dir)
    span = bar_source.bars(spark, data_dir).groupBy("ticker").agg(F.min("ts").alias("from_ts"),
                                                                   F.max("ts").alias("to_ts"))
    best = bw.select("ticker", F.lit("best").alias("kind"), F.col("best_score").alias("score"),
                     F.col("best_mean").alias("mean"))
    worst = bw.select("ticker", F.lit("worst").alias("kind"), F.col("worst_score").alias("score"),
                      F.col("worst_mean").alias("mean"))
    rows = (best.unionByName(worst).join(span, "ticker")
            .withColumn("target", F.lit("pctChange_close")).withColumn("shift", F.lit(-1))
            .select("ticker", "kind", "score", "mean", "from_ts", "to_ts", "target", "shift"))
    run = ["ticker", "from_ts", "to_ts", "target", "shift"]
    stored = store.upsert_rows(spark, rows, table_path(spark, "score_report", data_dir), run)
    return stored.join(span, ["ticker", "from_ts", "to_ts"], "left_semi").select(*rows.columns)
