"""Explicit schemas of the landed tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_LINES = T.StructType([
    T.StructField("ts", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjclose", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("file_id", T.LongType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("first_listed", T.DateType()),
])

COMPANY_JSON = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("p_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("sentiment_title", T.DoubleType()),
    T.StructField("sentiment_summary", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

MEASURE_BASES = ("gap", "range", "body", "wick", "volume_ratio", "rsi", "momentum", "drawdown")
MEASURES = tuple(f"{m}_{s}" for m in MEASURE_BASES for s in ("mean", "se", "worst"))

SETUP_SAMPLES = T.StructType(
    [T.StructField("sample_id", T.LongType()), T.StructField("outcome", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("unnamed_26", T.DoubleType())]
)

SCHEMAS = {
    "bar_lines": BAR_LINES,
    "instruments": INSTRUMENTS,
    "company_json": COMPANY_JSON,
    "news_articles": NEWS_ARTICLES,
    "setup_samples": SETUP_SAMPLES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
