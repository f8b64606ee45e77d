"""Signals, trade ledgers and returns built from bar series.

Most strategies here are window expressions: a position is the last signal
carried forward, a round trip is a segment between exits, a strategy value is
a product of one-bar factors taken as a sum of logarithms.  Only the
one-position-at-a-time ledger with stops and targets is a true state machine
(an exit depends on the entry chosen by earlier rows); it runs as one
``applyInPandas`` pass per instrument, whose history is bounded by the
trading calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.series import KEYS, ORDER, roll, series_window, signed_return


def next_return(df: DataFrame, ret_col: str = "pctChange_close", name: str = "profit", keys=KEYS, order=ORDER) -> DataFrame:
    """The next row's return as ``name``; NULL on the last row."""
    return df.withColumn(name, F.lead(ret_col).over(series_window(keys, order)))


def _six(x: Column, cond: Column, prefix: str) -> list[Column]:
    v = F.when(cond, x)
    return [F.count(v).alias(f"{prefix}n"), F.sum(v).alias(f"{prefix}sum"), F.min(v).alias(f"{prefix}min"),
            F.max(v).alias(f"{prefix}max"), F.avg(v).alias(f"{prefix}mean"),
            F.percentile(v, F.lit(0.5)).alias(f"{prefix}median")]


def score_bucket_stats(df: DataFrame, score: str = "score", profit: str = "profit", keys=KEYS) -> DataFrame:
    """Count, sum, min, max, mean and median of profit per score, over all rows, winners and losers.

    Rows with a NULL profit are left out; GOOD and BAD percentages are winners
    and losers per 100 rows.
    """
    x = F.col(profit)
    rows = df.filter(x.isNotNull())
    out = rows.groupBy(*keys, score).agg(*_six(x, F.lit(True), ""), *_six(x, x > 0, "win_"), *_six(x, x < 0, "loss_"))
    out = out.withColumns({c: F.col(c).cast("bigint") for c in ("n", "win_n", "loss_n")})
    return out.withColumns({"good_pct": 100.0 * F.col("win_n") / F.col("n"),
                            "bad_pct": 100.0 * F.col("loss_n") / F.col("n")})


def best_worst_score(buckets: DataFrame, measure: str = "mean", score: str = "score", keys=KEYS) -> DataFrame:
    """Per series the score with the largest and the smallest ``measure``; ties go to the lower score."""
    m, s = F.col(measure), F.col(score)
    return buckets.filter(m.isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct(s.alias("s"), m.alias("m")), F.struct(m, -s)).alias("b"),
        F.min_by(F.struct(s.alias("s"), m.alias("m")), F.struct(m, s)).alias("w"),
    ).select(*keys, F.col("b.s").alias("best_score"), F.col(f"b.m").alias(f"best_{measure}"),
             F.col("w.s").alias("worst_score"), F.col("w.m").alias(f"worst_{measure}"))


def score_direction(df: DataFrame, best_worst: DataFrame, score: str = "score", keys=KEYS) -> DataFrame:
    """2 (long) at the series' best score, 1 (short) at its worst, else 0; long wins a tie."""
    j = df.join(best_worst.select(*keys, "best_score", "worst_score"), list(keys), "left")
    d = F.when(F.col(score) == F.col("best_score"), 2).when(F.col(score) == F.col("worst_score"), 1).otherwise(0)
    return j.withColumn("direction", d.cast("int")).drop("best_score", "worst_score")


LEDGER_SCHEMA = T.StructType([
    T.StructField("entry_ts", T.DateType()), T.StructField("exit_ts", T.DateType()),
    T.StructField("side", T.StringType()), T.StructField("entry_price", T.DoubleType()),
    T.StructField("exit_price", T.DoubleType()), T.StructField("reason", T.StringType()),
    T.StructField("profit", T.DoubleType()),
])


def _signed(a: float, b: float, side: str) -> float:
    if a == 0 or b == 0 or a != a or b != b:
        return float("nan")
    if side == "long":
        return (b / a - 1) * 100 if b >= a else -(a / b - 1) * 100
    return (a / b - 1) * 100 if b <= a else -(b / a - 1) * 100


def trade_ledger(df: DataFrame, score: str = "score", price: str = "close", long_at: float = 2, short_at: float = 5,
                 close_long_at: float | None = None, close_short_at: float | None = None, stop: float | None = 10.0,
                 target: float | None = 7.0, keys: Sequence[str] = KEYS, order: str = ORDER, keep_open: bool = False) -> DataFrame:
    """One position at a time per series, one row per closed trade.

    Flat: open long where score <= ``long_at``, short where score >=
    ``short_at``, at that row's price.  In a position each later row tests,
    in order, the stop (a move of ``stop`` percent or more against the
    position), the target (``target`` percent or more in favour) and the
    signal (long closes at score >= ``close_long_at``, short at <=
    ``close_short_at``; by default the opposite entry levels).  The first that
    holds closes the trade at that price and the next row may open again.
    Moves and profit are signed percent returns from the entry.  Pass ``None``
    to switch a stop, target or signal exit off.  A trade still open at the
    end books nothing; with ``keep_open`` it has a row without an exit.
    """
    cl = short_at if close_long_at is None else close_long_at
    cs = long_at if close_short_at is None else close_short_at
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + list(LEDGER_SCHEMA.fields))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        ts = pdf[order].tolist()
        px = pdf[price].astype(float).to_numpy()
        sc = pd.to_numeric(pdf[score], errors="coerce").to_numpy(dtype=float)
        out = []
        side, entry, entry_ts = None, 0.0, None
        for i in range(len(ts)):
            s, p = sc[i], px[i]
            if side is None:
                if s <= long_at:
                    side, entry, entry_ts = "long", p, ts[i]
                elif s >= short_at:
                    side, entry, entry_ts = "short", p, ts[i]
                continue
            move = _signed(entry, p, side)
            reason = None
            if stop is not None and move == move and move <= -stop:
                reason = "stop"
            elif target is not None and move == move and move >= target:
                reason = "target"
            elif (side == "long" and cl is not None and s >= cl) or (side == "short" and cs is not None and s <= cs):
                reason = "signal"
            if reason:
                out.append((entry_ts, ts[i], side, entry, p, reason, move))
                side = None
        if keep_open and side:
            out.append((entry_ts, None, side, entry, None, None, None))
        res = pd.DataFrame(out, columns=[f.name for f in LEDGER_SCHEMA.fields])
        for k in keys:
            res.insert(0, k, pdf[k].iloc[0] if len(pdf) else None)
        return res[[f.name for f in schema.fields]]

    out = df.select(*keys, order, price, score).groupBy(*keys).applyInPandas(run, schema)
    return out.withColumn("profit", F.nanvl("profit", F.lit(None).cast("double")))


def ledger_summary(ledger: DataFrame, keys=KEYS) -> DataFrame:
    """Total profit, closed, good (>= 0) and bad trades, largest profit and largest loss per series."""
    p = F.col("profit")
    return ledger.groupBy(*keys).agg(
        F.sum(p).alias("total_profit"), F.count(F.lit(1)).alias("closed"), F.count_if(p >= 0).alias("good"),
        F.count_if(p < 0).alias("bad"), F.max(p).alias("max_profit"), F.min(F.when(p < 0, p)).alias("max_loss"))


def threshold_trades(df: DataFrame, score: str = "score", price: str = "close", low: float = 1, high: float = 5,
                     keys=KEYS, order=ORDER) -> DataFrame:
    """Long-only round trips: enter at a row with score <= low when flat, exit at the next row with score >= high.

    Exit rows split each series into segments; a segment's first low row is
    the entry and the exit row that ends it is the exit.  Pure window and
    aggregation work, no per-row state.
    """
    w = series_window(keys, order)
    is_exit = (F.col(score) >= high).cast("int")
    seg = F.coalesce(F.sum(is_exit).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = df.select(*keys, order, price, score).withColumns({"_exit": is_exit, "_seg": seg})
    entries = rows.filter(F.col(score) <= low).groupBy(*keys, "_seg").agg(
        F.min_by(F.struct(F.col(order).alias("entry_ts"), F.col(price).alias("entry_price")), F.col(order)).alias("e"))
    exits = rows.filter(F.col("_exit") == 1).select(*keys, "_seg", F.col(order).alias("exit_ts"),
                                                     F.col(price).alias("exit_price"))
    j = entries.join(exits, [*keys, "_seg"])
    return j.select(*keys, "e.entry_ts", "exit_ts", "e.entry_price", "exit_price",
                    ((F.try_divide(F.col("exit_price"), F.when(F.col("e.entry_price") != 0, F.col("e.entry_price"))) - 1)
                     * 100).alias("profit"))


def trade_excursions(df: DataFrame, signal: Column, horizon: int = 5, entry_col: str = "adjclose",
                     bracket: float = 3.0, keys=KEYS, order=ORDER) -> DataFrame:
    """Best and worst move and closing return over ``horizon`` rows from each signal row's entry price.

    The frame includes the signal row.  ``trade_pl`` is -bracket when the
    worst move reaches -bracket, else +bracket when the best reaches
    +bracket, else 0.  Rows without a full frame are left out.
    """
    w = series_window(keys, order)
    ahead = w.rowsBetween(0, horizon - 1)
    entry = F.when(F.col(entry_col) != 0, F.col(entry_col))
    df = df.withColumns({
        "_full": F.count(F.lit(1)).over(ahead) == horizon,
        "best": (F.try_divide(F.max("high").over(ahead), entry) - 1) * 100,
        "worst": (F.try_divide(F.min("low").over(ahead), entry) - 1) * 100,
        "close_return": (F.try_divide(F.lead(entry_col, horizon - 1).over(w), entry) - 1) * 100,
        "_signal": signal,
    })
    pl = F.when(F.col("worst") <= -bracket, -bracket).when(F.col("best") >= bracket, bracket).otherwise(0)
    return (df.filter(F.col("_signal") & F.col("_full"))
            .select(*keys, order, "best", "worst", "close_return", pl.cast("int").alias("trade_pl")))


def outcome_summary(exc: DataFrame, reward_ratio: float = 3.0, keys=KEYS) -> DataFrame:
    """Sums of bracket profit, best and worst moves, good, bad and total rows, and rows whose reward is
    at least ``reward_ratio`` times the risk (rows without risk are not counted there)."""
    pl, best, worst = F.col("trade_pl"), F.col("best"), F.col("worst")
    return exc.groupBy(*keys).agg(
        F.sum(pl).cast("bigint").alias("profit"), F.sum(best).alias("best_sum"), F.sum(worst).alias("worst_sum"),
        F.count_if(pl > 0).alias("good"), F.count_if(pl < 0).alias("bad"), F.count(F.lit(1)).alias("total"),
        F.count_if((worst < 0) & (best >= reward_ratio * -worst)).alias("good_ratio"))


def carry_forward(df: DataFrame, set_value: Column, name: str, default: int = 0, keys=KEYS, order=ORDER) -> DataFrame:
    """``name``: the last non-NULL ``set_value`` so far in the series, ``default`` before any."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.coalesce(F.last(set_value, ignorenulls=True).over(w), F.lit(default)).cast("int"))


def holdings_orders(df: DataFrame, rsi: str = "rsi_14_close", pct_b: str = "bbands_20_close", size: int = 100,
                    keys=KEYS, order=ORDER) -> DataFrame:
    """Hold ``size`` after an oversold RSI (< 30) with %B < 0, nothing after an overbought one (> 70) with %B > 1.

    ``order`` is the change in holding; each series' first row is dropped.
    """
    r, b = F.col(rsi), F.col(pct_b)
    setv = F.when((r < 30) & (b < 0), F.lit(size)).when((r > 70) & (b > 1), F.lit(0))
    w = series_window(keys, order)
    out = carry_forward(df, setv, "holding", 0, keys, order)
    out = out.withColumns({"order": (F.col("holding") - F.lag("holding").over(w)).cast("int")})
    return out.filter(F.col("order").isNotNull())


def band_signals(df: DataFrame, value: str = "close", lower: str = "bb_lower_20_close", upper: str = "bb_upper_20_close",
                 keys=KEYS, order=ORDER) -> DataFrame:
    """1 (buy) where the value leaves the band downwards, -1 (sell) upwards, else 0; ``position`` is
    1 after the last buy, 0 after the last sell or before any signal."""
    sig = F.when(F.col(value) < F.col(lower), 1).when(F.col(value) > F.col(upper), -1).otherwise(0)
    out = df.withColumn("signal", sig.cast("int"))
    return carry_forward(out, F.when(F.col("signal") == 1, 1).when(F.col("signal") == -1, 0), "position", 0, keys, order)


def crossover_signals(df: DataFrame, fast: str, slow: str, keys=KEYS, order=ORDER) -> DataFrame:
    """1 where ``fast`` crosses above ``slow``, -1 where it crosses below, else 0 (0 with any NULL line)."""
    w = series_window(keys, order)
    pf, ps = F.lag(fast).over(w), F.lag(slow).over(w)
    f, s = F.col(fast), F.col(slow)
    sig = F.when((f > s) & (pf <= ps), 1).when((f < s) & (pf >= ps), -1).otherwise(0)
    return df.withColumn("signal", sig.cast("int"))


def strategy_grid(df: DataFrame, fasts: Sequence[int] = (10, 15, 20, 25), slows: Sequence[int] = (30, 40, 50),
                  capital: float = 100000.0, price: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """Final value of ``capital`` for every fast/slow mean crossover pair, beside buy-and-hold, ranked.

    Position is 1 where the fast mean is above the slow one; each row's factor
    is ``1 + previous position * simple return``; the value is the product of
    the factors, taken as ``exp(sum(log))`` with zero factors counted apart.
    No costs.  Rank 1 is the largest value, ties to the smaller fast, then slow.
    """
    w = series_window(keys, order)
    periods = sorted(set(fasts) | set(slows))
    means = {n: roll(F.avg, price, n, w) for n in periods}
    df = df.select(*keys, order, price).withColumns({f"_m{n}": means[n] for n in periods})
    ret = F.try_divide(F.col(price), F.when(F.lag(price).over(w) != 0, F.lag(price).over(w))) - 1
    grid = [(f, s) for f in fasts for s in slows if f < s]
    cols = {"_r": ret}
    for f, s in grid:
        cols[f"_p{f}_{s}"] = F.when(F.col(f"_m{f}") > F.col(f"_m{s}"), 1).otherwise(0)
    df = df.withColumns(cols)
    aggs = [F.min_by(price, order).alias("_first"), F.max_by(price, order).alias("_last")]
    for f, s in grid:
        fac = 1 + F.coalesce(F.lag(f"_p{f}_{s}").over(w), F.lit(0)) * F.col("_r")
        df = df.withColumn(f"_f{f}_{s}", fac)
        aggs += [F.sum(F.when(F.col(f"_f{f}_{s}") > 0, F.log(F.col(f"_f{f}_{s}")))).alias(f"_l{f}_{s}"),
                 F.count_if(F.col(f"_f{f}_{s}") <= 0).alias(f"_z{f}_{s}")]
    per = df.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"),
                 F.when(F.col(f"_z{f}_{s}") > 0, F.lit(0.0))
                 .otherwise(capital * F.exp(F.coalesce(F.col(f"_l{f}_{s}"), F.lit(0.0)))).alias("final_value"))
        for f, s in grid]))
    out = per.select(*keys, (capital * F.try_divide(F.col("_last"), F.when(F.col("_first") != 0, F.col("_first"))))
                     .alias("buy_hold"), rows.alias("g")).select(*keys, "g.*", "buy_hold")
    rank_w = Window.partitionBy(*keys).orderBy(F.col("final_value").desc(), "fast", "slow")
    return out.withColumn("rank", F.row_number().over(rank_w))


def ma_screen(df: DataFrame, value: str = "adjclose", period: int = 200, last: int = 20, keys=KEYS, order=ORDER) -> DataFrame:
    """Rows below and above the ``period``-row mean, overall and over each series' last ``last`` rows."""
    w = series_window(keys, order)
    rev = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    df = df.withColumns({"_m": roll(F.avg, value, period, w), "_rk": F.row_number().over(rev)})
    v, m, recent = F.col(value), F.col("_m"), F.col("_rk") <= last
    return df.groupBy(*keys).agg(
        F.count_if(v < m).alias("below_all"), F.count_if(v > m).alias("above_all"),
        F.count_if(recent & (v < m)).alias("below_last20"), F.count_if(recent & (v > m)).alias("above_last20"))
