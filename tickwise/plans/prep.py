"""Jobs that slice, split, align, window and scale bar series for study and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.series import series_window, signed_return as signed
from tickwise.operators import datasets as ds
from tickwise.operators import features as feats
from tickwise.operators import indicators as ind
from tickwise.sources.bars import BAR_COLUMNS, bars

KEY = ("ticker", "ts")
SEQ_COLUMNS = ("close", "pctChange_close", "sma_2_close", "volatility_10_adjclose")


def filter_bars(spark: SparkSession, data_dir: str, tickers=("QXM", "NQZ"), start="2015-01-01",
                end="2020-01-01") -> DataFrame:
    """Bars of the chosen tickers in ``[start, end)``."""
    return ds.filter_bars(bars(spark, data_dir), tickers, start, end)


def slice_series(spark: SparkSession, data_dir: str, last: int = 3000) -> DataFrame:
    """Each ticker's last 3,000 bars."""
    return ds.slice_series(bars(spark, data_dir), last=last)


def pad_future_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """All bars plus ten future-dated copies of each ticker's last bar."""
    return ds.pad_future_rows(bars(spark, data_dir), n)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flag score with each bar's close and next-bar label attached by key."""
    b = bars(spark, data_dir)
    score = feats.six_flags(b).select(*KEY, "rules_binary_features_sum")
    labels = ind.shift_label(ind.is_up(b, ["close"]), "isUp_close", -1)
    out = ds.align_series(score, b, ["close"])
    return ds.align_series(out, labels, ["predict_isUp_close"])


def time_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """The last 20% (rounded up) of each ticker's bars as test, the rest train."""
    return ds.time_split(bars(spark, data_dir), test_fraction).select(*KEY, "split")


def signed_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and short percent return of each bar's close move."""
    b = bars(spark, data_dir)
    w = series_window()
    prev = F.lag("close").over(w)
    df = b.withColumn("_prev", prev).filter(F.col("_prev").isNotNull())
    return df.select(*KEY, signed("_prev", "close", "long").alias("long_return"),
                     signed("_prev", "close", "short").alias("short_return"))


def _sequence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.features_sequence(ds.time_split(bars(spark, data_dir), 0.2))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-bar feature windows paired with the next close."""
    return ds.sequence_windows(_sequence_rows(spark, data_dir), SEQ_COLUMNS, "close", 3, 1).select(
        *KEY, "seq", "target")


def last_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's newest full three-bar feature window."""
    return ds.last_sequence(_sequence_rows(spark, data_dir), SEQ_COLUMNS, 3)


def minmax_scale_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scaled sequence features and the per-ticker train statistics they were scaled with."""
    rows = _sequence_rows(spark, data_dir)
    stats = ds.minmax_fit(rows, SEQ_COLUMNS, ("ticker",), F.col("split") == "train")
    scaled = ds.minmax_transform(rows.select(*KEY, *SEQ_COLUMNS), stats, SEQ_COLUMNS, ("ticker",))
    return scaled, stats


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence features scaled 0-1 per ticker with statistics of its training rows."""
    return minmax_scale_frames(spark, data_dir)[0].select(*KEY, *SEQ_COLUMNS)


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled features returned to their units."""
    scaled, stats = minmax_scale_frames(spark, data_dir)
    return ds.minmax_inverse(scaled, stats, SEQ_COLUMNS, ("ticker",)).select(*KEY, *SEQ_COLUMNS)
