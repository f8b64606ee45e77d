"""Feature sets: ordered recipes of indicators over bar series.

``add_features`` runs a caller's own recipe, in which later steps read the columns
of earlier ones.  The named sets reproduce the research feature tables the mining
and model jobs consume.  Window steps are grouped before the one
recurrence pass so the whole set plans as one shuffle by ticker.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.series import KEYS, ORDER, mean_rose_expr, series_window
from tickwise.operators import indicators as ind
from tickwise.operators.recursive import Recurrence, recurrences, rsi_flags


@dataclass(frozen=True)
class Step:
    """One column of a recipe: its place in the order of steps, its name, the columns it reads and how to make it.

    ``make`` takes the window over a row and all rows before it in its series.
    """

    exec_id: int
    name: str
    reads: tuple[str, ...]
    make: Callable[[WindowSpec], Column]


def mean_step(exec_id: int, field: str, period: int) -> Step:
    """``ema_<period>_<field>``: the plain mean of the last ``period`` rows."""
    return Step(exec_id, f"ema_{period}_{field}", (field,), lambda w: ind.roll(F.avg, field, period, w))


def pct_change_step(exec_id: int, field: str) -> Step:
    """``pctChange_<field>``: percent change from the previous row."""
    return Step(exec_id, f"pctChange_{field}", (field,), lambda w: ind.pct_change_expr(field, w))


def is_up_step(exec_id: int, field: str) -> Step:
    """``isUp_<field>``: whether the column rose from the previous row."""
    return Step(exec_id, f"isUp_{field}", (field,), lambda w: ind.is_up_expr(field, w))


MEAN_PERIODS = (2, 3, 5, 10, 20, 50, 100)
PRICE_FIELDS = ("close", "high", "low")


def add_features(df: DataFrame, steps: Iterable[Step], keys=KEYS, order=ORDER) -> DataFrame:
    """Add the steps' columns by ascending ``exec_id``, whatever their place in the list.

    A step whose column exists leaves the table as it is; one that reads a column which neither the table nor
    an earlier step has raises a ``ValueError`` that names it.  Steps that don't read each other run in one pass.
    """
    w, known, layer = series_window(keys, order), set(df.columns), {}
    for step in sorted(steps, key=lambda s: (s.exec_id, s.name)):
        if step.name in known:
            continue
        if missing := [c for c in step.reads if c not in known]:
            raise ValueError(f"step {step.exec_id} ({step.name}) reads the missing column {missing[0]!r}")
        if not layer.keys().isdisjoint(step.reads):
            df, layer = df.withColumns(layer), {}
        layer[step.name] = step.make(w)
        known.add(step.name)
    return df.withColumns(layer)


# Flags of the wide feature table, in recipe order: 22 up-flags then 14 RSI flags.
WIDE_UP_FIELDS = ("close",) + tuple(f"ema_{n}_{f}" for f in PRICE_FIELDS for n in MEAN_PERIODS)
WIDE_PCT_FIELDS = ("open", "close", "low", "high") + tuple(
    f"ema_{n}_{f}" for f in ("high", "close", "low") for n in MEAN_PERIODS)
WIDE_RSI_FIELDS = tuple(f"ema_{n}_low" for n in MEAN_PERIODS)
WIDE_STOCH = (("close", 14), ("close", 25), ("open", 25), ("high", 25), ("low", 25))
WIDE_FLAGS = tuple(f"isUp_{f}" for f in WIDE_UP_FIELDS) + tuple(
    name for f in WIDE_RSI_FIELDS for name in (f"isRsi_met80_14_{f}", f"isRsi_let20_14_{f}"))
WIDE_FEATURES = (
    tuple(f"ema_{n}_{f}" for f in PRICE_FIELDS for n in MEAN_PERIODS)
    + tuple(f"isUp_{f}" for f in WIDE_UP_FIELDS)
    + tuple(f"pctChange_{f}" for f in WIDE_PCT_FIELDS)
    + tuple(f"rsi_14_{f}" for f in WIDE_RSI_FIELDS)
    + tuple(name for f in WIDE_RSI_FIELDS for name in (f"isRsi_met80_14_{f}", f"isRsi_let20_14_{f}"))
    + tuple(f"stoch_{n}_{f}" for f, n in WIDE_STOCH)
)


def features_wide(bars: DataFrame, keys=KEYS, order=ORDER, drop_warmup: bool = True) -> DataFrame:
    """The 94-column research table: 21 means, 22 up-flags, 25 percent changes,
    7 RSIs of the low means with 14 threshold flags, and 5 stochastics (36 flags).

    With ``drop_warmup`` the rows whose features are incomplete are removed
    (the first 112 of each series).
    """
    w = series_window(keys, order)
    cols = {}
    for f in PRICE_FIELDS:
        for n in MEAN_PERIODS:
            cols[f"ema_{n}_{f}"] = ind.roll(F.avg, f, n, w)
    df = bars.withColumns(cols)
    df = df.withColumn("isUp_close", ind.is_up_expr("close", w)).withColumns(
        {f"isUp_ema_{n}_{f}": mean_rose_expr(f, n, w) for f in PRICE_FIELDS for n in MEAN_PERIODS})
    df = df.withColumns({f"pctChange_{f}": ind.pct_change_expr(f, w) for f in WIDE_PCT_FIELDS})
    for f, n in WIDE_STOCH:
        df = ind.stoch(df, f, n, keys, order)
    df = recurrences(df, [Recurrence("rsi", f, 14) for f in WIDE_RSI_FIELDS], keys, order)
    for f in WIDE_RSI_FIELDS:
        df = rsi_flags(df, f, 14)
    df = df.select(*bars.columns, *WIDE_FEATURES)
    return ind.drop_incomplete(df, WIDE_FEATURES) if drop_warmup else df


# The 43-step recipe, in execution order: (kind, arguments).
SHORT_RECIPE = (
    ("pct_change", "close"), ("pct_change", "low"), ("pct_change", "high"),
    ("ema", "close", 20),
    ("is_up", "close"), ("is_up", "high"), ("is_up", "low"), ("is_up", "ema_20_close"),
    ("ema", "close", 2), ("ema", "high", 2), ("ema", "low", 2), ("ema", "high", 3), ("ema", "low", 3),
    ("ema", "close", 3), ("ema", "low", 5), ("ema", "high", 5), ("ema", "close", 5),
    ("is_up", "ema_2_high"), ("is_up", "ema_2_low"), ("is_up", "ema_2_close"), ("is_up", "ema_3_close"),
    ("is_up", "ema_3_high"), ("is_up", "ema_3_low"), ("is_up", "ema_5_close"), ("is_up", "ema_5_high"),
    ("is_up", "ema_5_low"),
    ("ema", "close", 10), ("is_up", "ema_10_close"),
    ("compare", "isUp_ema_2_close", "isUp_ema_5_close"), ("compare", "isUp_ema_3_close", "isUp_ema_5_close"),
    ("compare", "isUp_ema_3_close", "isUp_ema_10_close"), ("compare", "isUp_ema_5_close", "isUp_ema_10_close"),
    ("compare", "isUp_ema_5_close", "isUp_ema_20_close"), ("compare", "isUp_ema_10_close", "isUp_ema_20_close"),
    ("compare", "ema_2_close", "ema_5_close"), ("compare", "ema_3_close", "ema_5_close"),
    ("compare", "ema_3_close", "ema_10_close"), ("compare", "ema_5_close", "ema_10_close"),
    ("compare", "ema_5_close", "ema_20_close"), ("compare", "ema_10_close", "ema_20_close"),
    ("rsi", "ema_2_low", 3), ("rsi", "ema_3_low", 5), ("rsi", "ema_5_low", 3),
)


def _recipe_flags(recipe) -> tuple[str, ...]:
    out = []
    for step in recipe:
        kind = step[0]
        if kind == "is_up":
            out.append(f"isUp_{step[1]}")
        elif kind == "compare":
            out.append(f"isUp2_{step[1]}_{step[2]}")
        elif kind == "rsi":
            out += [f"isRsi_met80_{step[2]}_{step[1]}", f"isRsi_let20_{step[2]}_{step[1]}"]
    return tuple(out)


SHORT_FLAGS = _recipe_flags(SHORT_RECIPE)


def run_recipe(bars: DataFrame, recipe=SHORT_RECIPE, keys=KEYS, order=ORDER) -> DataFrame:
    """Apply a recipe of plain steps; windows first, then one recurrence pass, then comparisons."""
    w = series_window(keys, order)
    df = bars
    rsi_steps = []
    means = {f"ema_{n}_{f}": (f, n) for kind, f, n in (s for s in recipe if s[0] == "ema")}
    for step in recipe:
        kind = step[0]
        if kind == "pct_change":
            df = df.withColumn(f"pctChange_{step[1]}", ind.pct_change_expr(step[1], w))
        elif kind == "ema":
            df = df.withColumn(f"ema_{step[2]}_{step[1]}", ind.roll(F.avg, step[1], step[2], w))
        elif kind == "is_up":
            mean = means.get(step[1])
            df = df.withColumn(f"isUp_{step[1]}", mean_rose_expr(*mean, w) if mean else ind.is_up_expr(step[1], w))
        elif kind == "rsi":
            rsi_steps.append(Recurrence("rsi", step[1], step[2]))
        elif kind != "compare":
            raise ValueError(f"unknown recipe step {kind!r}")
    if rsi_steps:
        df = recurrences(df, rsi_steps, keys, order)
        for r in rsi_steps:
            df = rsi_flags(df, r.field, r.period)
    for step in recipe:
        if step[0] == "compare":
            df = ind.compare_flag(df, step[1], step[2])
    return df


def features_short(bars: DataFrame, keys=KEYS, order=ORDER, drop_warmup: bool = True) -> DataFrame:
    """The 43-step recipe: 14 up-flags, 12 comparisons and 3 RSIs with 6 flags (32 flags)."""
    df = run_recipe(bars, SHORT_RECIPE, keys, order)
    return ind.drop_incomplete(df, [c for c in df.columns if c not in bars.columns]) if drop_warmup else df


SIX_UP_FIELDS = ("open", "high", "low", "close", "adjclose", "volume")
SIX_FLAGS = tuple(f"isUp_{f}" for f in SIX_UP_FIELDS)


def six_flags(bars: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """The six up-flags of open, high, low, close, adjclose and volume and their sum.

    A flag is 1 where the value and the previous one are present and the value
    is above it; the first row gives 0.
    """
    w = series_window(keys, order)
    df = bars.withColumns({f"isUp_{f}": ind.is_up_diff_expr(f, w) for f in SIX_UP_FIELDS})
    return ind.flag_score(df, SIX_FLAGS)


TREND_FEATURES = (
    "pctChange_open", "pctChange_high", "pctChange_low", "pctChange_close",
    "sma_50_close", "sma_50_high", "sma_50_low", "sma_100_close", "sma_100_high", "sma_100_low",
)
TREND_FLAGS = SIX_FLAGS + ("isUp_sma_50_close", "isUp_sma_100_close", "isUp_pctChange_close")


def features_trend(bars: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """Percent changes, 50- and 100-row means, nine up-flags and their sum as ``score``.

    Rows with any missing feature are dropped.
    """
    w = series_window(keys, order)
    df = bars.withColumns({f"pctChange_{f}": ind.pct_change_expr(f, w) for f in ("open", "high", "low", "close")})
    df = df.withColumns({f"sma_{n}_{f}": ind.roll(F.avg, f, n, w) for n in (50, 100) for f in PRICE_FIELDS})
    df = df.withColumns({f"isUp_{f}": ind.is_up_diff_expr(f, w) for f in SIX_UP_FIELDS})
    df = df.withColumns({"isUp_sma_50_close": mean_rose_expr("close", 50, w),
                         "isUp_sma_100_close": mean_rose_expr("close", 100, w),
                         "isUp_pctChange_close": ind.is_up_diff_expr("pctChange_close", w)})
    df = ind.flag_score(df, TREND_FLAGS, name="score")
    return ind.drop_incomplete(df, TREND_FEATURES)


SEQUENCE_FEATURES = ("isUp_close", "pctChange_close", "pctChange_high", "pctChange_low",
                     "sma_2_close", "sma_3_close", "volatility_10_adjclose")


def features_sequence(bars: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """Model inputs per bar: up-flag, three percent changes, 2- and 3-row means and 10-row volatility.

    Rows with any missing feature are dropped.
    """
    w = series_window(keys, order)
    df = bars.withColumns({
        "isUp_close": ind.is_up_expr("close", w),
        "pctChange_close": ind.pct_change_expr("close", w),
        "pctChange_high": ind.pct_change_expr("high", w),
        "pctChange_low": ind.pct_change_expr("low", w),
        "sma_2_close": ind.roll(F.avg, "close", 2, w),
        "sma_3_close": ind.roll(F.avg, "close", 3, w),
        "volatility_10_adjclose": ind.roll(F.stddev_samp, "adjclose", 10, w) * F.lit(math.sqrt(10)),
    })
    return ind.drop_incomplete(df, SEQUENCE_FEATURES)
