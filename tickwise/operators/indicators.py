"""Technical indicators computed with bounded window frames.

Every function takes a bar-like DataFrame and returns it with new columns,
named as ``<indicator>_<period>_<field>``.  All of them use the same
``Window.partitionBy(keys).orderBy(order)`` so a chain of them plans as one
shuffle by series and one sort; a series of daily bars is bounded by the
trading calendar, so a window partition never outgrows a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import (
    KEYS,
    ORDER,
    flag,
    frame,
    full,
    is_up_diff_expr,
    is_up_expr,
    pct_change_expr,
    position,
    roll,
    series_window,
)


def _name(x) -> str:
    """Column-name form of a number: 0.5 becomes 0p5."""
    return str(x).replace(".", "p").replace("-", "_")


def row_index(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER, name: str = "idx") -> DataFrame:
    """Zero-based position of each row within its series."""
    return df.withColumn(name, position(series_window(keys, order)))


def pct_change(df: DataFrame, fields: Iterable[str] = ("close",), keys=KEYS, order=ORDER) -> DataFrame:
    """``pctChange_<f>``: percent change from the previous row; NULL first and from a zero base."""
    w = series_window(keys, order)
    return df.withColumns({f"pctChange_{f}": pct_change_expr(f, w) for f in fields})


def is_up(df: DataFrame, fields: Iterable[str] = ("close",), keys=KEYS, order=ORDER) -> DataFrame:
    """``isUp_<f>``: 1 where the percent change is positive; the first row, ties and falls give 0."""
    w = series_window(keys, order)
    return df.withColumns({f"isUp_{f}": is_up_expr(f, w) for f in fields})


def is_up_diff(df: DataFrame, fields: Iterable[str] = ("close",), keys=KEYS, order=ORDER) -> DataFrame:
    """``isUp_<f>`` from the difference with the previous row; differs from ``is_up`` on negatives."""
    w = series_window(keys, order)
    return df.withColumns({f"isUp_{f}": is_up_diff_expr(f, w) for f in fields})


def sma(df: DataFrame, field: str = "close", periods: Iterable[int] = (2, 3, 5, 10, 20, 50, 100),
        keys=KEYS, order=ORDER, prefix: str = "sma") -> DataFrame:
    """``<prefix>_<n>_<f>``: mean of the last n rows."""
    w = series_window(keys, order)
    return df.withColumns({f"{prefix}_{n}_{field}": roll(F.avg, field, n, w) for n in periods})


def ema(df: DataFrame, field: str = "close", periods: Iterable[int] = (2, 3, 5, 10, 20, 50, 100),
        keys=KEYS, order=ORDER) -> DataFrame:
    """``ema_<n>_<f>``: the plain mean of the last n rows.

    The feature sets this library reproduces call a simple mean "ema", and
    every flag built on them depends on that, so the name is kept.
    """
    return sma(df, field, periods, keys, order, prefix="ema")


def volatility(df: DataFrame, field: str = "adjclose", periods: Iterable[int] = (10,), keys=KEYS, order=ORDER) -> DataFrame:
    """``volatility_<n>_<f>``: sample deviation of the level over n rows times sqrt(n)."""
    w = series_window(keys, order)
    return df.withColumns({
        f"volatility_{n}_{field}": roll(F.stddev_samp, field, n, w) * F.lit(math.sqrt(n)) for n in periods
    })


def period_high(df: DataFrame, period: int = 20, field: str = "high", keys=KEYS, order=ORDER) -> DataFrame:
    """``is_period<n>_high_<f>``: 1 where f is the maximum of the n-row frame (ties count)."""
    w = series_window(keys, order)
    return df.withColumn(
        f"is_period{period}_high_{field}",
        F.when(full(w, period), (F.col(field) >= F.max(field).over(frame(w, period))).cast("int")),
    )


def period_low(df: DataFrame, period: int = 20, field: str = "low", keys=KEYS, order=ORDER) -> DataFrame:
    """``is_period<n>_low_<f>``: 1 where f is the minimum of the n-row frame (ties count)."""
    w = series_window(keys, order)
    return df.withColumn(
        f"is_period{period}_low_{field}",
        F.when(full(w, period), (F.col(field) <= F.min(field).over(frame(w, period))).cast("int")),
    )


def period_range_pct(df: DataFrame, period: int = 5, base_field: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """``pctChange_high_<p>periods`` and ``pctChange_low_<p>periods``.

    Over the p+1 rows ending here, the highest high as a percent above, and
    the lowest low as a percent below, the base: ``base_field`` p-1 rows back.
    NULL for the first p+1 rows and from a zero base.
    """
    w = series_window(keys, order)
    p = period
    span = w.rowsBetween(-p, 0)
    base = F.lag(base_field, p - 1).over(w) if p >= 1 else F.col(base_field)
    ok = (F.row_number().over(w) > p + 1) & (base != 0)
    return df.withColumns({
        f"pctChange_high_{p}periods": F.when(ok, (F.try_divide(F.max("high").over(span), base) - 1) * 100),
        f"pctChange_low_{p}periods": F.when(ok, (1 - F.try_divide(F.min("low").over(span), base)) * 100),
    })


def breakout_flags(df: DataFrame, pct: float = 5, period: int = 10, base_field: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """``is_<pct>pctChange_isHigh_<p>periods_back`` and the ``isLow`` mirror.

    High: this high is the maximum of the last p+1 rows and at least pct%
    above ``base_field`` p rows back.  Low mirrors it.  NULL for the first p rows.
    """
    w = series_window(keys, order)
    span = w.rowsBetween(-period, 0)
    base = F.lag(base_field, period).over(w)
    ready = F.row_number().over(w) > period
    up = (F.col("high") == F.max("high").over(span)) & (F.col("high") >= base * (1 + pct / 100.0))
    down = (F.col("low") == F.min("low").over(span)) & (F.col("low") <= base * (1 - pct / 100.0))
    tag = _name(pct)
    return df.withColumns({
        f"is_{tag}pctChange_isHigh_{period}periods_back": F.when(ready, flag(up)),
        f"is_{tag}pctChange_isLow_{period}periods_back": F.when(ready, flag(down)),
    })


def forward_move_labels(df: DataFrame, pct: float = 5, period: int = 5, base_field: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """``<pct>pctChange_high_<p>periods_forward`` and the ``low`` twin.

    1 where the price moves at least pct% from this row's base within this row and the next
    p rows (highest high up, lowest low down); NULL where fewer than p rows follow or the base is 0.
    """
    w = series_window(keys, order)
    ahead = w.rowsBetween(0, period)
    known = (F.count(F.lit(1)).over(ahead) == period + 1) & (F.col(base_field) != 0)
    high, low = (F.try_divide(f(c).over(ahead), F.col(base_field)) for f, c in ((F.max, "high"), (F.min, "low")))
    tag = _name(pct)
    return df.withColumns({
        f"{tag}pctChange_high_{period}periods_forward": F.when(known, flag((high - 1) * 100 >= pct)),
        f"{tag}pctChange_low_{period}periods_forward": F.when(known, flag((1 - low) * 100 >= pct)),
    })


def stoch(df: DataFrame, field: str = "close", period: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    """``stoch_<n>_<f>`` = 100 * (f - LL) / (HH - LL) over the n-row highs and lows; NULL where HH = LL."""
    w = series_window(keys, order)
    hh = roll(F.max, "high", period, w)
    ll = roll(F.min, "low", period, w)
    return df.withColumn(f"stoch_{period}_{field}", 100 * F.try_divide(F.col(field) - ll, F.when(hh != ll, hh - ll)))


def williams(df: DataFrame, field: str = "close", period: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    """``williams_<n>_<f>`` = -100 * (HH - f) / (HH - LL); NULL where HH = LL."""
    w = series_window(keys, order)
    hh = roll(F.max, "high", period, w)
    ll = roll(F.min, "low", period, w)
    return df.withColumn(f"williams_{period}_{field}", -100 * F.try_divide(hh - F.col(field), F.when(hh != ll, hh - ll)))


def roc(df: DataFrame, field: str = "close", period: int = 12, keys=KEYS, order=ORDER) -> DataFrame:
    """``roc_<n>_<f>``: percent change over n rows; NULL for the first n rows and from a zero base."""
    w = series_window(keys, order)
    return df.withColumn(f"roc_{period}_{field}", pct_change_expr(field, w, period))


def bollinger(df: DataFrame, field: str = "close", period: int = 20, width: float = 2.0, keys=KEYS, order=ORDER) -> DataFrame:
    """Bands at mean ± width population deviations and %B, the position within them."""
    w = series_window(keys, order)
    m = roll(F.avg, field, period, w)
    s = roll(F.stddev_pop, field, period, w)
    upper, lower = m + width * s, m - width * s
    return df.withColumns({
        f"bb_upper_{period}_{field}": upper,
        f"bb_lower_{period}_{field}": lower,
        f"bbands_{period}_{field}": F.try_divide(F.col(field) - lower, F.when(s != 0, upper - lower)),
    })


def compare_flag(df: DataFrame, left: str, right: str) -> DataFrame:
    """``isUp2_<a>_<b>``: 1 where a >= b, 0 otherwise or where either is missing (a level test)."""
    return df.withColumn(f"isUp2_{left}_{right}", flag(F.col(left) >= F.col(right)))


def flag_score(df: DataFrame, flags: Sequence[str], weights: dict[str, float] | None = None,
               name: str = "rules_binary_features_sum") -> DataFrame:
    """Row-wise (optionally weighted) sum of flags, a missing flag counting 0."""
    terms = [
        (F.coalesce(F.col(f), F.lit(0)) * (weights or {}).get(f, 1)) for f in flags
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    if weights is None:
        total = total.cast("int")
    return df.withColumn(name, total)


def shift_label(df: DataFrame, field: str = "isUp_close", periods: int = -1, keys=KEYS, order=ORDER,
                drop_unlabelled: bool = True) -> DataFrame:
    """``predict_<f>``: f shifted by ``periods`` rows; a negative shift looks ahead.

    Rows left without a label are dropped unless ``drop_unlabelled`` is false.
    """
    w = series_window(keys, order)
    shifted = F.lead(field, -periods).over(w) if periods < 0 else F.lag(field, periods).over(w)
    out = df.withColumn(f"predict_{field}", shifted)
    if drop_unlabelled:
        out = out.filter(F.col(f"predict_{field}").isNotNull())
    return out


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any NULL in ``subset`` (all columns by default): gaps, warm-up, unlabelled tail."""
    return df.na.drop("any", subset=list(subset) if subset else None)
