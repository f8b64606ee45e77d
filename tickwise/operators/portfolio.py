"""Trades of many series held side by side as one equal-weight portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.series import KEYS, ORDER, series_window


def held_returns(bars: DataFrame, trades: DataFrame, price: str = "close", keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Each bar with ``side``, the position held into it, and ``bar_return``, its percent return to the holder.

    A trade holds the bars after its entry up to its exit, or all later ones if ``exit_ts`` is NULL; trades of a
    series don't overlap.  Prices that are not above 0 are bad ticks: their bars return 0 and the next return
    starts from the last good price.
    """
    w = series_window(keys, order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    entries = trades.select(*keys, F.col("entry_ts").alias(order), F.struct("side", "exit_ts").alias("_trade"))
    rows = bars.select(*keys, order, price).join(entries, [*keys, order], "left").withColumns({
        "_open": F.last("_trade", ignorenulls=True).over(before),
        "_from": F.last(F.when(F.col(price) > 0, F.col(price)), ignorenulls=True).over(before)})
    held = F.col("_open.exit_ts").isNull() | (F.col(order) <= F.col("_open.exit_ts"))
    change = F.when(F.col(price) > 0, (F.col(price) / F.col("_from") - 1) * 100)
    side = F.when(held, F.col("_open.side"))
    return rows.select(*keys, order, side.alias("side"), F.coalesce(F.when(side == "short", -change).otherwise(change), F.lit(0.0)).alias("bar_return"))


def portfolio_value(held: DataFrame, start: float = 100_000.0, order: str = ORDER) -> DataFrame:
    """``ts, n_long, n_short, day_return, value, drawdown``: every date of ``held_returns``' rows, the held ones weighted equally."""
    days = held.groupBy(order).agg(
        F.count_if(F.col("side") == "long").alias("n_long"), F.count_if(F.col("side") == "short").alias("n_short"),
        F.coalesce(F.avg(F.when(F.col("side").isNotNull(), F.col("bar_return"))), F.lit(0.0)).alias("day_return"))
    so_far = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    valued = days.withColumn("value", start * F.product(1 + F.col("day_return") / 100).over(so_far))
    highest = F.greatest(F.lit(start), F.max("value").over(so_far))
    return valued.withColumn("drawdown", (F.col("value") / highest - 1) * 100)
