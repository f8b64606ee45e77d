"""Persisted tables updated by key: the bar store, the feature table and the report table.

A stored table is a folder of immutable parts and a log.  An update writes a new part under a fresh
name and then appends one small log file that names it, which either happens or doesn't.  Readers
follow the log, so a stop at any point leaves the table as it was, and parts without a log entry are
never read.  A ``base`` entry replaces all parts before it; those may be deleted once no query reads
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import table_path
from tickwise.sources.bars import CLEAN_BAR_COLUMNS, PRICE_COLUMNS, is_gap, read_bar_lines

STORE_SCHEMA = T.StructType([
    T.StructField("ts", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("adjclose", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("file_id", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
])
LOG_SCHEMA = "seq bigint, part string, base boolean"
MAX_PARTS = 8
"""Parts that a read may have to merge before an update folds them into one."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored_parts(spark: SparkSession, table: str) -> list[str]:
    """Folders of the table's current parts, oldest first."""
    if not path_exists(spark, f"{table}/log"):
        return []
    entries = sorted(spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log").collect())  # one row for each update
    first = max((i for i, e in enumerate(entries) if e.base), default=0)
    return [f"{table}/{e.part}" for e in entries[first:]]


def new_part(table: str) -> str:
    """A fresh folder name for a part of ``table``."""
    return f"{table}/part-{uuid.uuid4().hex}"


def commit_part(spark: SparkSession, table: str, part: str, base: bool) -> None:
    """Make a finished part visible, in place of all earlier ones if it is a ``base``."""
    log = f"{table}/log"
    seq = spark.read.schema(LOG_SCHEMA).parquet(log).count() if path_exists(spark, log) else 0
    spark.createDataFrame([(seq, part.rsplit("/", 1)[1], base)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Store ``df``, which may be computed from ``table`` itself, as the table's new contents."""
    part = new_part(table)
    df.write.parquet(part)
    commit_part(spark, table, part, base=True)
    return spark.read.schema(df.schema).parquet(part)


# ------------------------------------------------------------------ bar store


def _winners(rows: DataFrame) -> DataFrame:
    w = F.max(F.struct("landed_at", "file_id", *PRICE_COLUMNS, "volume")).alias("w")
    return rows.groupBy("ticker", "ts").agg(w).select(
        "ts", *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS + ("volume", "file_id", "landed_at")], "ticker")


def merge_bar_batch(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Merge landed lines into the bar store.

    A stored bar yields only to a non-gap line from a later extract (later ``landed_at``, then larger
    ``file_id``).  Merging the same lines again changes nothing.  Gap lines and the ids of the merged
    extracts are kept beside the bars.
    """
    part = new_part(store)
    bars = lines.filter(~is_gap()).select(
        "ticker", "ts", *PRICE_COLUMNS, F.col("volume").cast("bigint").alias("volume"), "file_id", "landed_at")
    _winners(bars).write.parquet(f"{part}/bars")
    lines.filter(is_gap()).select("file_id", "ticker", "ts", "landed_at").write.parquet(f"{part}/gaps")
    lines.select("file_id").distinct().write.parquet(f"{part}/extracts")
    commit_part(spark, store, part, base=False)
    if len(stored_parts(spark, store)) > MAX_PARTS:
        _fold(spark, store)


def _fold(spark: SparkSession, store: str) -> None:
    part, parts = new_part(store), stored_parts(spark, store)
    _winners(_stored_bars(spark, parts)).write.parquet(f"{part}/bars")
    for name in ("gaps", "extracts"):
        spark.read.parquet(*(f"{p}/{name}" for p in parts)).distinct().write.parquet(f"{part}/{name}")
    commit_part(spark, store, part, base=True)


def _stored_bars(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(*(f"{p}/bars" for p in parts)) if parts else spark.createDataFrame([], STORE_SCHEMA)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The bar store in the clean bar layout."""
    return _winners(_stored_bars(spark, stored_parts(spark, store))).select(*CLEAN_BAR_COLUMNS)


def upsert_lines(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Merge all extracts in ``lines`` that the store hasn't merged yet, in one pass, and return the store."""
    if parts := stored_parts(spark, store):
        lines = lines.join(spark.read.parquet(*(f"{p}/extracts" for p in parts)), "file_id", "left_anti")
    if not lines.isEmpty():
        merge_bar_batch(spark, lines, store)
    return read_store(spark, store)


def upsert_bars(spark: SparkSession, data_dir: str, name: str = "bar_store") -> DataFrame:
    """Merge newly landed extracts into the stored bar table and return it."""
    return upsert_lines(spark, read_bar_lines(spark, data_dir), table_path(spark, name, data_dir))


# ------------------------------------------------------------- feature table


def read_rows(spark: SparkSession, table: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The stored table: for each combination of ``keys``, its rows in the latest part that has any."""
    parts = [spark.read.schema(schema).parquet(p).withColumn("_part", F.lit(i)) for i, p in enumerate(stored_parts(spark, table))]
    if len(parts) < 2:
        return (parts[0] if parts else spark.createDataFrame([], schema).withColumn("_part", F.lit(0))).drop("_part")
    latest = F.max("_part").over(Window.partitionBy(*keys))
    return reduce(DataFrame.unionByName, parts).withColumn("_latest", latest).filter("_part = _latest").drop("_part", "_latest")


def upsert_rows(spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Store ``rows``, replacing stored rows with the same ``keys``; other stored rows stay.  Returns the table.

    Only rows of keys that are new or changed are written.
    """
    schema, part = rows.schema, new_part(table)
    if not stored_parts(spark, table):
        return replace_table(spark, rows, table)
    stored = read_rows(spark, table, keys, schema)
    both = rows.withColumn("_n", F.lit(1)).unionByName(stored.withColumn("_n", F.lit(-1)))
    differ = both.groupBy(*schema.names).agg(F.sum("_n").alias("_n")).filter("_n != 0").select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    rows.join(differ, same, "left_semi").write.parquet(part)
    if not spark.read.schema(schema).parquet(part).isEmpty():
        commit_part(spark, table, part, base=False)
    stored = read_rows(spark, table, keys, schema)
    return replace_table(spark, stored, table) if len(stored_parts(spark, table)) > MAX_PARTS else stored
