"""Dated events beside price series: the bar an event acts on, returns after it, and a
long-or-out backtest on event scores.

An event falls on the first bar on or after its day.  Each bar is listed under the calendar
days it stands for, so events meet bars by an equality join on (series, day): a series with
very many events is spread over its days instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.series import KEYS, ORDER, series_window
from tickwise.operators.stats import quantiles


def attach_next_bar(events: DataFrame, bars: DataFrame, day: str, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """Each event with the columns of its series' first bar on or after ``day``.

    The bar's columns are NULL where ``day`` is NULL or lies after the last bar.
    """
    since = F.coalesce(F.date_add(F.lag(order).over(series_window(keys, order)), 1), F.col(order))
    by_day = bars.withColumn("_since", since).withColumn("_day", F.explode(F.sequence("_since", order))).drop("_since")
    first = bars.groupBy(*keys).agg(F.min(order).alias("_first"))
    dated = events.join(first, list(keys), "left").withColumn(
        "_day", F.when(F.col(day).isNotNull(), F.greatest(day, "_first")))
    return dated.join(by_day, [*keys, "_day"], "left").drop("_day", "_first")


def event_returns(events: DataFrame, bars: DataFrame, day: str, groups: Sequence[str], horizon: int = 5) -> DataFrame:
    """Percent returns from an event's bar to the ``horizon``-th bar after it, summed up per group.

    ``n_events`` counts all events, ``n_priced`` those with both bars.  Group values may be NULL.
    """
    ahead = F.lead("close", horizon).over(series_window())
    priced = bars.select(*KEYS, ORDER, ((ahead / F.col("close") - 1) * 100).alias("_return"))
    rows = attach_next_bar(events, priced, day).withColumn("_group", F.to_json(F.struct(*groups)))
    medians = quantiles(rows.filter(F.col("_return").isNotNull()), ["_group"], "_return", (0.5,))
    return (rows.groupBy("_group", *groups)
            .agg(F.count(F.lit(1)).alias("n_events"), F.count("_return").alias("n_priced"),
                 F.avg("_return").alias("mean_return"),
                 F.avg((F.col("_return") > 0).cast("double")).alias("up_share"))
            .join(medians, "_group", "left")
            .select(*groups, "n_events", "n_priced", "mean_return", F.col("_q")[0].alias("median_return"), "up_share"))


def score_backtest(items: DataFrame, bars: DataFrame, day: str, score: str, enter: float = 0.2, leave: float = -0.2,
                   cash: float = 100_000.0) -> DataFrame:
    """Hold a series from a bar whose mean item score is at least ``enter`` until one at ``leave`` or below.

    One row per series with an item that falls on a bar: its items, changes of position, the
    final value without costs and the value of holding throughout.  Items without a day or score are left out.
    """
    daily = (items.filter(F.col(day).isNotNull() & F.col(score).isNotNull())
             .groupBy(*KEYS, day).agg(F.sum(score).alias("_sum"), F.count(score).alias("_n")))
    scores = (attach_next_bar(daily, bars.select(*KEYS, ORDER), day).filter(F.col(ORDER).isNotNull())
              .groupBy(*KEYS, ORDER).agg(F.sum("_n").alias("_n"), F.round(F.sum("_sum") / F.sum("_n"), 6).alias("_score")))
    w = series_window()
    signal = F.when(F.col("_score") >= enter, 1).when(F.col("_score") <= leave, 0)
    held = F.coalesce(F.last(signal, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    before = F.lag("_held", 1, 0).over(w)
    growth = F.coalesce(1 + F.col("_before") * (F.col("close") / F.lag("close").over(w) - 1), F.lit(1.0))
    path = (bars.select(*KEYS, ORDER, "close").join(scores, [*KEYS, ORDER], "left")
            .withColumn("_held", held).withColumn("_before", before).withColumn("_growth", growth))
    return (path.groupBy(*KEYS)
            .agg(F.sum("_n").alias("n_items"), F.count_if(F.col("_held") > F.col("_before")).alias("buys"),
                 F.count_if(F.col("_held") < F.col("_before")).alias("sells"),
                 (F.product("_growth") * cash).alias("final_value"),
                 (F.max_by("close", ORDER) / F.min_by("close", ORDER) * cash).alias("buy_hold"))
            .filter(F.col("n_items") > 0))
