"""Indicator jobs over the landed bar table.

Each job takes ``(spark, data_dir)``, resolves the bar extracts under
``data_dir`` into one bar per ticker and date, and returns one row per bar
with the indicator columns.  Nothing is collected; the caller decides whether
to write, show or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.series import flag, series_window
from tickwise.operators import features as feats
from tickwise.operators import indicators as ind
from tickwise.operators.recursive import Recurrence, recurrences, rsi_flags
from tickwise.sources.bars import bars

KEY = ("ticker", "ts")


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of close from the previous bar."""
    return ind.pct_change(bars(spark, data_dir), ["close"]).select(*KEY, "pctChange_close")


def is_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where close rose from the previous bar."""
    return ind.is_up(bars(spark, data_dir), ["close"]).select(*KEY, "isUp_close")


def is_up_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where close minus the previous close is positive."""
    return ind.is_up_diff(bars(spark, data_dir), ["close"]).select(*KEY, "isUp_close")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of close over 2, 3, 5, 10, 20, 50 and 100 bars."""
    df = ind.sma(bars(spark, data_dir), "close", feats.MEAN_PERIODS)
    return df.select(*KEY, *[f"sma_{n}_close" for n in feats.MEAN_PERIODS])


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain means named ema for close, high and low (21 columns)."""
    df = bars(spark, data_dir)
    for f in feats.PRICE_FIELDS:
        df = ind.ema(df, f, feats.MEAN_PERIODS)
    return df.select(*KEY, *[f"ema_{n}_{f}" for f in feats.PRICE_FIELDS for n in feats.MEAN_PERIODS])


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bar volatility of the adjusted close level."""
    return ind.volatility(bars(spark, data_dir), "adjclose", [10]).select(*KEY, "volatility_10_adjclose")


def period_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where the high is the highest of the last 20 bars."""
    return ind.period_high(bars(spark, data_dir), 20, "high").select(*KEY, "is_period20_high_high")


def period_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where the low is the lowest of the last 20 bars."""
    return ind.period_low(bars(spark, data_dir), 20, "low").select(*KEY, "is_period20_low_low")


def period_range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent range of the last 6 highs and lows against the close 4 bars back."""
    df = ind.period_range_pct(bars(spark, data_dir), 5)
    return df.select(*KEY, "pctChange_high_5periods", "pctChange_low_5periods")


def breakout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """11-bar highs 5% above, and lows 5% below, the close 10 bars back."""
    df = ind.breakout_flags(bars(spark, data_dir), 5, 10)
    return df.select(*KEY, "is_5pctChange_isHigh_10periods_back", "is_5pctChange_isLow_10periods_back")


def forward_move_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether price rises or falls 5% from the close within the next five bars."""
    df = ind.forward_move_labels(bars(spark, data_dir), 5, 5)
    return df.select(*KEY, "5pctChange_high_5periods_forward", "5pctChange_low_5periods_forward")


def stoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-bar stochastic oscillator of close."""
    return ind.stoch(bars(spark, data_dir), "close", 14).select(*KEY, "stoch_14_close")


def williams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-bar Williams %R of close."""
    return ind.williams(bars(spark, data_dir), "close", 14).select(*KEY, "williams_14_close")


def roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-bar rate of change of close."""
    return ind.roc(bars(spark, data_dir), "close", 12).select(*KEY, "roc_12_close")


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar Bollinger bands of close and %B."""
    df = ind.bollinger(bars(spark, data_dir), "close", 20)
    return df.select(*KEY, "bb_upper_20_close", "bb_lower_20_close", "bbands_20_close")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-bar RSI of close with the 80 and 20 threshold flags."""
    df = rsi_flags(recurrences(bars(spark, data_dir), [Recurrence("rsi", "close", 14)]), "close", 14)
    return df.select(*KEY, "rsi_14_close", "isRsi_met80_14_close", "isRsi_let20_14_close")


def stochrsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the 14-bar RSI within its own 14-bar range."""
    df = recurrences(bars(spark, data_dir), [Recurrence("stochrsi", "close", 14)])
    return df.select(*KEY, "stochrsi_14_close")


def kama(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bar Kaufman adaptive moving average of close."""
    return recurrences(bars(spark, data_dir), [Recurrence("kama", "close", 10)]).select(*KEY, "kama_10_close")


def ppo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage price oscillator of close, slow 26, fast 12."""
    df = recurrences(bars(spark, data_dir), [Recurrence("ppo", "close", slow=26, fast=12, signal=9)])
    return df.select(*KEY, "ppo_26_12_9_close")


def pvo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage volume oscillator, slow 26, fast 12."""
    df = recurrences(bars(spark, data_dir), [Recurrence("pvo", "volume", slow=26, fast=12, signal=9)])
    return df.select(*KEY, "pvo_26_12_9_volume")


def tsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """True strength index of close, slow 26, fast 12."""
    df = recurrences(bars(spark, data_dir), [Recurrence("tsi", "close", slow=26, fast=12, signal=9)])
    return df.select(*KEY, "tsi_26_12_9_close")


def compare_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where close is at or above its 20-bar mean."""
    df = ind.compare_flag(ind.sma(bars(spark, data_dir), "close", [20]), "close", "sma_20_close")
    return df.select(*KEY, "isUp2_close_sma_20_close")


def flag_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six up-flags and their sum per bar."""
    return feats.six_flags(bars(spark, data_dir)).select(*KEY, *feats.SIX_FLAGS, "rules_binary_features_sum")


def shift_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """isUp_close with the next bar's isUp_close as label; the unlabelled last bar is dropped."""
    df = ind.shift_label(ind.is_up(bars(spark, data_dir), ["close"]), "isUp_close", -1)
    return df.select(*KEY, "isUp_close", "predict_isUp_close")


def features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 94-column feature table with 36 flags, warm-up rows removed."""
    return feats.features_wide(bars(spark, data_dir))


def features_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45-step recipe feature set with 32 flags, warm-up rows removed."""
    return feats.features_short(bars(spark, data_dir))


def features_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend features and their nine-flag score."""
    return feats.features_trend(bars(spark, data_dir)).select(*KEY, *feats.TREND_FEATURES, "score")


def features_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs for sequence forecasting."""
    return feats.features_sequence(bars(spark, data_dir)).select(*KEY, *feats.SEQUENCE_FEATURES)


def add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recipe with a step of its own: each bar's price range, how it moved, and the three-bar mean of close."""
    recipe = [feats.is_up_step(40, "range"), feats.mean_step(10, "close", 3), feats.pct_change_step(30, "range"),
              feats.Step(20, "range", ("high", "low"), lambda w: F.col("high") - F.col("low")), feats.mean_step(50, "close", 3)]
    return feats.add_features(bars(spark, data_dir), recipe).select(*KEY, "ema_3_close", "range", "pctChange_range", "isUp_range")
