"""Rule-mining jobs: single-window mining, walk-forward folds, selection, signals and profit.

The mined rows are each ticker's bars with the six up-flags (open, high, low,
close, adjclose, volume) and, as label, the next bar's ``isUp_close``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import datasets as ds
from tickwise.operators import features as feats
from tickwise.operators import indicators as ind
from tickwise.operators import rules
from tickwise.operators import stats
from tickwise.session import cut_lineage, new_table_path
from tickwise.sources.bars import bars

LABEL = "predict_isUp_close"
SINGLE_MAX_LEN = 2
FOLD_MAX_LEN = 3
TRAIN, STEP = 100, 5
HIGH, LOW = 0.8, 0.2


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = feats.six_flags(bars(spark, data_dir))
    return ind.shift_label(flags, "isUp_close", -1)


def _mined(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = _labelled(spark, data_dir)
    return rows, rules.mine_rules(rows, feats.SIX_FLAGS, LABEL, SINGLE_MAX_LEN, rule_pct=0.7, rule_limit=1.0)


def mine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the one- and two-flag rules that predicted the next bar at least 70% of the time."""
    return _mined(spark, data_dir)[1].select(
        "ticker", "rule_id", "direction", "total_comb", "predicted_true", "predicted_true_pct", "total")


def rule_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which each kept rule matched, hit or miss."""
    rows, kept = _mined(spark, data_dir)
    return rules.rule_match_dates(rows, kept, feats.SIX_FLAGS, LABEL, SINGLE_MAX_LEN)


def rank_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept rule of each ticker in order of hit ratio."""
    return rules.rank_rules(_mined(spark, data_dir)[1]).select(
        "ticker", "rank", "rule_id", "direction", "total_comb", "predicted_true", "predicted_true_pct")


def rule_filter(spark: SparkSession, data_dir: str, last: int = 100) -> DataFrame:
    """Bars among each ticker's last 100 where close and volume rose and the next close rose too."""
    values = {"isUp_close": 1, "isUp_volume": 1, LABEL: 1}
    return rules.rule_filter(_labelled(spark, data_dir), values, start=-last).select("ticker", "ts", "idx", *values)


def next_session_watchlist(spark: SparkSession, data_dir: str, last: int = 100, min_hits: int = 5) -> DataFrame:
    """Tickers ranked for the next session by the best recent record among the rules their latest bar matches.

    Rules are counted over the last 100 labelled bars.  Tickers without a bar on the latest day are left
    out.  The final ranking sorts one row per traded ticker.
    """
    rows = _fold_rows(spark, data_dir)
    window = ds.slice_series(rows.filter(F.col(LABEL).isNotNull()), last=last)
    mined = rules.mine_rules(window, feats.SIX_FLAGS, LABEL, SINGLE_MAX_LEN, rule_pct=0.0, min_hits=min_hits)
    latest = rows.filter(F.col(LABEL).isNull()).select("ticker", "ts", *feats.SIX_FLAGS)
    latest = latest.join(F.broadcast(bars(spark, data_dir).agg(F.max("ts").alias("ts"))), "ts")
    firing = rules.matched_rules(latest, feats.SIX_FLAGS, SINGLE_MAX_LEN).select("ticker", "ts", "direction", "mask")
    best = rules.rank_rules(mined.join(firing, ["ticker", "direction", "mask"])).filter("rank = 1")
    text = rules.rule_candidates(spark, feats.SIX_FLAGS, SINGLE_MAX_LEN, LABEL).select("rule_id", "rule_desc")
    order = Window.orderBy(F.desc("predicted_true_pct"), "ticker")
    return best.join(F.broadcast(text), "rule_id").withColumn("rank", F.row_number().over(order)).select(
        "ticker", "ts", "rule_id", "direction", "rule_desc", "total_comb", "predicted_true", "predicted_true_pct", "rank")


def best_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and direction, the kept rule with the best hit ratio among those with two or more hits."""
    return rules.best_rules(_mined(spark, data_dir)[1], min_hits=2).select(
        "ticker", "direction", "rule_id", "predicted_true_pct", "predicted_true")


def best_rule_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing prices on the dates the best UP and DOWN rules matched."""
    rows, kept = _mined(spark, data_dir)
    best = rules.best_rules(kept, min_hits=2).select("ticker", "direction", "rule_id", "mask")
    dates = rules.rule_match_dates(rows, best, feats.SIX_FLAGS, LABEL, SINGLE_MAX_LEN)
    matched = dates.join(best, ["ticker", "rule_id"]).select(
        "ticker", "direction", F.explode("predicted_trade_dates").alias("ts"))
    return matched.join(bars(spark, data_dir).select("ticker", "ts", "close"), ["ticker", "ts"])


def _fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = feats.six_flags(bars(spark, data_dir))
    return ind.shift_label(flags, "isUp_close", -1, drop_unlabelled=False)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds per ticker: train on 100 bars, test the next 5, stepping by 5."""
    return rules.walk_forward_folds(bars(spark, data_dir), TRAIN, STEP)


def _mined_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fold_rows(spark, data_dir)
    mined = rules.mine_rules_by_fold(rows, feats.SIX_FLAGS, LABEL, TRAIN, STEP, FOLD_MAX_LEN)
    return mined


def mine_rules_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """All UP and DOWN rules of up to three flags with a hit inside each fold's training window."""
    mined = _mined_by_fold(spark, data_dir)
    folds = rules.walk_forward_folds(bars(spark, data_dir), TRAIN, STEP).select(
        "ticker", "fold", F.col("train_start").alias("start_date"), F.col("train_end").alias("end_date"))
    return mined.join(folds, ["ticker", "fold"]).select(
        "ticker", "fold", "rule_id", "direction", "total_rules", "predicted_true", "predicted_true_pct", "total",
        "start_date", "end_date")


def select_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's long and short rules by hit ratio."""
    return rules.select_rules(_mined_by_fold(spark, data_dir), high=HIGH, low=LOW).select("ticker", "fold", "rule_id", "side")


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _fold_rows(spark, data_dir)
    return rules.selected_fold_signals(rows, feats.SIX_FLAGS, LABEL, TRAIN, STEP, FOLD_MAX_LEN, high=HIGH, low=LOW)


def fold_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry signals of each fold's test window; conflicts go short."""
    return _signals(spark, data_dir)


def _fold_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = ind.pct_change(bars(spark, data_dir), ["close"])
    return rules.fold_profit(_signals(spark, data_dir), returns)


def fold_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, good trades and summed next-bar return per fold and side."""
    return _fold_profit(spark, data_dir).select("ticker", "fold", "side", "trades", "good", "profit")


def walk_forward_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total walk-forward profit per ticker, added over folds."""
    folds = rules.walk_forward_folds(bars(spark, data_dir), TRAIN, STEP)
    return rules.walk_forward_profit(folds, _fold_profit(spark, data_dir))


def walk_forward_rule_backtest(spark: SparkSession, data_dir: str, last: int = 3000, max_len: int = 3,
                               train: int = TRAIN, step: int = STEP) -> DataFrame:
    """The whole walk-forward job on the wide feature table.

    Last 3,000 bars per ticker, the 94-column features with warm-up rows
    dropped, the next bar's ``isUp_close`` as label, rules over the 36 flags
    mined per fold, selected by hit ratio, applied to each fold's test window
    and scored by the next bar's return.  One row per ticker: folds, trades,
    long and short profit and the total.
    """
    b = ds.slice_series(bars(spark, data_dir), last=last)
    wide = cut_lineage(feats.features_wide(b).select("ticker", "ts", "pctChange_close", *feats.WIDE_FLAGS))
    rows = ind.shift_label(wide, "isUp_close", -1, drop_unlabelled=False)
    flags = list(feats.WIDE_FLAGS)
    signals = rules.selected_fold_signals(rows, flags, LABEL, train, step, max_len, high=HIGH, low=LOW)
    profit = rules.fold_profit(signals, wide.select("ticker", "ts", "pctChange_close"))
    per_fold = profit.groupBy("ticker", "fold").agg(
        F.sum("trades").alias("trades"),
        F.sum(F.when(F.col("side") == "long", F.col("profit"))).alias("long_profit"),
        F.sum(F.when(F.col("side") == "short", F.col("profit"))).alias("short_profit"))
    folds = rules.walk_forward_folds(wide, train, step).select("ticker", "fold")
    return (folds.join(per_fold, ["ticker", "fold"], "left").groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("folds"),
                 F.coalesce(F.sum("trades"), F.lit(0)).cast("bigint").alias("trades"),
                 F.coalesce(F.sum("long_profit"), F.lit(0.0)).alias("long_profit"),
                 F.coalesce(F.sum("short_profit"), F.lit(0.0)).alias("short_profit"))
            .withColumn("total_profit", F.col("long_profit") + F.col("short_profit")))


def single_window_exploration(spark: SparkSession, data_dir: str, last: int = 100, max_len: int = 2,
                              min_hits: int = 5, prune_at: float = 0.9) -> DataFrame:
    """The whole single-window job on the recipe features.

    The 32 recipe flags per ticker, pruned of flags that correlate ``prune_at``
    or more with an earlier flag over the ticker's rows; rules of up to two
    remaining flags mined over the last 100 labelled bars with any hit ratio;
    and the best UP and DOWN rule with at least five hits, with its text,
    counts and the dates it matched.
    """
    short = feats.features_short(bars(spark, data_dir))
    rows = ind.shift_label(short, "isUp_close", -1)
    flags = list(feats.SHORT_FLAGS)
    # four steps read the flags, whose recipe costs far more than their few bits on disk
    stored = new_table_path(spark, "recipe_flags", data_dir)
    rows.select("ticker", "ts", *flags, LABEL).write.parquet(stored)
    # counting rules takes far longer than the few bytes suggest, so the rows are spread over all tasks again
    rows = spark.read.parquet(stored).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "ticker")
    pruned = stats.prune_correlated(stats.correlation_matrix(rows, flags, keys=("ticker",)), flags,
                                    threshold=prune_at, keys=("ticker",))
    dropped_mask = pruned.filter(~F.col("keep")).groupBy("ticker").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position"))).alias("_dropped"))
    rows = ds.slice_series(rows, last=last)
    mined = rules.mine_rules(rows, flags, LABEL, max_len, rule_pct=0.0, rule_limit=1.0)
    mined = mined.join(dropped_mask, "ticker", "left").filter(
        F.coalesce(F.col("mask").bitwiseAND(F.col("_dropped")), F.lit(0)) == 0)
    best = rules.best_rules(mined, min_hits=min_hits)
    cands = rules.rule_candidates(spark, flags, max_len, LABEL).select("rule_id", "rule_desc")
    dates = rules.rule_match_dates(rows, best, flags, LABEL, max_len)
    return (best.join(F.broadcast(cands), "rule_id").join(dates, ["ticker", "rule_id"], "left")
            .select("ticker", "direction", "rule_id", "rule_desc", "total_comb", "predicted_true",
                    "predicted_true_pct", "total", "predicted_trade_dates"))
