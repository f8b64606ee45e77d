"""Landing of vendor bar extracts.

Vendors deliver overlapping CSV extracts per instrument; each line of an
extract is a row of ``bar_lines``.  Extracts disagree on revised bars and on
the dividend adjustment, some lines are gaps (only date and ticker), and the
same line can land twice.  ``resolve_bars`` turns them into one bar per
(ticker, ts): the line from the newest extract wins, ties going to the larger
``file_id``.

At scale the resolution is one hash aggregation on (ticker, ts) with a
map-side partial step, so a heavily traded symbol spreads over its dates and
repeated lines collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import new_table_path
from tickwise.tables import read_table

PRICE_COLUMNS = ("open", "high", "low", "close", "adjclose")
BAR_COLUMNS = ("ticker", "ts", "open", "high", "low", "close", "adjclose", "volume")
CLEAN_BAR_COLUMNS = BAR_COLUMNS + ("file_id",)

CLEAN_BARS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjclose", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("file_id", T.LongType()),
])


def normalize_symbol(col: str | Column) -> Column:
    """Upper case, surrounding white space and a leading index caret removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"^\^", ""))


def is_gap(df: DataFrame | None = None) -> Column:
    """A line without one of open, high, low or close."""
    return F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()


def read_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed extract lines with their declared schema and a normalised ticker."""
    return read_table(spark, data_dir, "bar_lines").withColumn("ticker", normalize_symbol("ticker"))


def gap_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines that carry no price, with the extract they came from."""
    return lines.filter(is_gap()).select("file_id", "file_name", "ticker", "ts", "landed_at")


def resolve_bars(lines: DataFrame) -> DataFrame:
    """One bar per (ticker, ts) from the newest extract that has a price for it.

    ``lines`` must already carry a normalised ticker.  Zero closes are kept;
    volume becomes a 64-bit integer and stays NULL where NULL.
    """
    winner = F.max(F.struct(
        "landed_at", "file_id", *PRICE_COLUMNS, F.col("volume").cast("bigint").alias("volume")
    )).alias("w")
    return (
        lines.filter(~is_gap())
        .groupBy("ticker", "ts")
        .agg(winner)
        .select("ticker", "ts", *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS + ("volume", "file_id")])
    )


def clean_bars_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved bar table as a plan over ``bar_lines`` (nothing is written)."""
    return resolve_bars(read_bar_lines(spark, data_dir))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved bars without the provenance column: the input of every series operator."""
    return clean_bars_frame(spark, data_dir).select(*BAR_COLUMNS)


def write_bar_table(df: DataFrame, path: str) -> None:
    """Write the bar table to a new folder, partitioned by ticker, so per-ticker reads prune files."""
    df.repartition("ticker").write.partitionBy("ticker").parquet(path)


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a bar table written by ``write_bar_table`` with its schema."""
    return spark.read.schema(CLEAN_BARS_SCHEMA).parquet(path).select(*CLEAN_BAR_COLUMNS)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracts: quarantine gaps, resolve overlaps, write the bar table.

    Gap lines go to the ``bar_gaps`` table with their ``file_id``; the resolved
    bars go to the ``bars`` table partitioned by ticker.  Returns the written
    bar table.
    """
    lines = read_bar_lines(spark, data_dir)
    gap_lines(lines).write.parquet(new_table_path(spark, "bar_gaps", data_dir))
    out = new_table_path(spark, "bars", data_dir)
    write_bar_table(resolve_bars(lines), out)
    return read_bar_table(spark, out)


def bar_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: lines, exact repeats, gaps, bars won in the clean table, date span."""
    raw = read_table(spark, data_dir, "bar_lines")
    lines = raw.withColumn("ticker", normalize_symbol("ticker"))
    per_file = lines.groupBy("file_id").agg(
        F.min("ticker").alias("ticker"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_gap()).alias("n_gaps"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    distinct_lines = raw.groupBy(*raw.columns).count().groupBy("file_id").agg(
        F.sum(F.col("count") - 1).cast("bigint").alias("n_repeats")
    )
    won = resolve_bars(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_won"))
    return (
        per_file.join(distinct_lines, "file_id", "left")
        .join(won, "file_id", "left")
        .select(
            "file_id", "ticker", "n_lines",
            F.coalesce("n_repeats", F.lit(0)).cast("bigint").alias("n_repeats"),
            "n_gaps",
            F.coalesce("n_won", F.lit(0)).cast("bigint").alias("n_won"),
            "first_ts", "last_ts",
        )
    )
