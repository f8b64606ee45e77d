"""CSV snapshots of bar series, one file per ticker, in the vendor layout.

The layout is the vendor's: header ``,open,high,low,close,adjclose,volume,ticker``
with the date in the unnamed first column, oldest bar first.  Each ticker is
one partition of the write, so its rows form one file; a ticker's history is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_COLUMNS = ("open", "high", "low", "close", "adjclose", "volume", "ticker")
SNAPSHOT_SCHEMA = T.StructType([T.StructField("", T.DateType())] + [
    T.StructField(c, T.LongType() if c == "volume" else (T.StringType() if c == "ticker" else T.DoubleType()))
    for c in SNAPSHOT_COLUMNS])


def write_snapshots(bars: DataFrame, path: str) -> None:
    """One CSV file per ticker under the new folder ``path/symbol=<ticker>/``, oldest first, with the vendor header."""
    rows = bars.select(F.col("ts").alias(""), *SNAPSHOT_COLUMNS, F.col("ticker").alias("symbol"))
    (rows.repartition("symbol").sortWithinPartitions("symbol", "")
     .write.partitionBy("symbol").option("header", True)
     .option("emptyValue", "").csv(path))  # else the unnamed column's header is a pair of quotes


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshots written by ``write_snapshots`` back with their schema."""
    return (spark.read.schema(SNAPSHOT_SCHEMA).option("header", True).csv(path)
            .withColumnRenamed("", "ts"))
