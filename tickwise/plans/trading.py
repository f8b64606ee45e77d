"""Trading jobs: score statistics, ledgers, excursions and indicator strategies.

The score is the six-flag ``rules_binary_features_sum`` of each bar; profit
is the next bar's percent change of close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.series import series_window
from tickwise.operators import features as feats
from tickwise.operators import indicators as ind
from tickwise.operators import portfolio, stats
from tickwise.operators import trades as tr
from tickwise.operators.recursive import Recurrence, recurrences
from tickwise.sources.bars import bars

KEY = ("ticker", "ts")
SCORE = "rules_binary_features_sum"


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bars(spark, data_dir)
    return ind.pct_change(feats.six_flags(b), ["close"])


def _buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tr.next_return(_scored(spark, data_dir), "pctChange_close", "profit")
    return tr.score_bucket_stats(rows.withColumn("score", F.col(SCORE)), "score", "profit")


def score_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar profit statistics per ticker and flag score."""
    return _buckets(spark, data_dir)


def best_worst_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker the scores with the highest and lowest mean next-bar profit."""
    return tr.best_worst_score(_buckets(spark, data_dir))


def score_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar marked long at its ticker's best score and short at its worst."""
    rows = _scored(spark, data_dir).select(*KEY, F.col(SCORE).alias("score"))
    return tr.score_direction(rows, tr.best_worst_score(_buckets(spark, data_dir))).select(*KEY, "score", "direction")


def _ledger(spark: SparkSession, data_dir: str, keep_open: bool = False) -> DataFrame:
    rows = _scored(spark, data_dir).withColumn("score", F.col(SCORE))
    return tr.trade_ledger(rows, "score", "close", long_at=2, short_at=5, stop=10.0, target=7.0, keep_open=keep_open)


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-driven long/short ledger with a 7% target and a 10% stop."""
    return _ledger(spark, data_dir)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value and drawdown of the ledger's positions on all tickers, held as one equal-weight portfolio."""
    return portfolio.portfolio_value(portfolio.held_returns(bars(spark, data_dir), _ledger(spark, data_dir, keep_open=True)))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker totals of the ledger."""
    return tr.ledger_summary(_ledger(spark, data_dir))


def threshold_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-only round trips entering at score <= 1 and leaving at score >= 5."""
    rows = _scored(spark, data_dir).withColumn("score", F.col(SCORE))
    return tr.threshold_trades(rows, "score", "close", low=1, high=5)


def _excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _scored(spark, data_dir)
    return tr.trade_excursions(rows, F.col(SCORE) >= 5, 5, "adjclose", 3.0)


def trade_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-bar best, worst and closing moves from each long signal, with the 3% bracket outcome."""
    return _excursions(spark, data_dir)


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker totals of bracketed signal outcomes."""
    return tr.outcome_summary(_excursions(spark, data_dir))


def _rsi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ind.bollinger(bars(spark, data_dir), "close", 20)
    return recurrences(b, [Recurrence("rsi", "close", 14)])


def holdings_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of 100 after oversold RSI and %B, 0 after overbought, and the orders between them."""
    return tr.holdings_orders(_rsi_bands(spark, data_dir)).select(*KEY, "holding", "order")


def band_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy below the lower Bollinger band, sell above the upper, and the resulting position."""
    b = ind.bollinger(bars(spark, data_dir), "close", 20)
    return tr.band_signals(b).select(*KEY, "signal", "position")


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossings of the 15-bar mean over the 40-bar mean of close."""
    b = ind.sma(bars(spark, data_dir), "close", (15, 40))
    return tr.crossover_signals(b, "sma_15_close", "sma_40_close").select(*KEY, "signal")


def strategy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value of 100,000 for each fast/slow crossover pair beside buy-and-hold, ranked per ticker."""
    return tr.strategy_grid(bars(spark, data_dir)).select(
        "ticker", "fast", "slow", "final_value", "buy_hold", "rank")


def ma_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars below and above the 200-bar mean of adjusted close, overall and in the last 20."""
    return tr.ma_screen(bars(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up-flags whose correlation with close is at least 0.1 or at most -0.1, per ticker."""
    rows = feats.six_flags(bars(spark, data_dir))
    return stats.target_correlation(rows, list(feats.SIX_FLAGS), "close", 0.1)


SENSITIVITY_FACTORS = (0.9, 0.95, 1.05, 1.1)


def last_bar_sensitivity(spark: SparkSession, data_dir: str, factors=SENSITIVITY_FACTORS) -> DataFrame:
    """The latest trend score per ticker if the last close were scaled by each factor.

    Only the rows the trend features reach back over (the 100-bar means and
    the change of the mean) are re-scored: each ticker's last 102 bars are
    copied once per factor (a fixed, small grid), the last bar's close and
    adjusted close are scaled, the low follows a fall and the high a rise,
    and the trend score is recomputed per (ticker, factor).  Factor 1.0 is the
    unchanged score.  The score is NULL where the last bar's features are
    incomplete, as after a close of 0.
    """
    b = bars(spark, data_dir)
    tail = b.withColumn("_rk", F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("ts").desc())))
    tail = tail.filter(F.col("_rk") <= 102)
    grid = tail.withColumn("factor", F.explode(F.array(*[F.lit(float(f)) for f in (1.0, *factors)])))
    last = F.col("_rk") == 1
    fac = F.col("factor")
    new_close = F.col("close") * fac
    grid = grid.withColumns({
        "close": F.when(last, new_close).otherwise(F.col("close")),
        "adjclose": F.when(last, F.col("adjclose") * fac).otherwise(F.col("adjclose")),
        "low": F.when(last & (fac < 1), F.least(F.col("low"), new_close)).otherwise(F.col("low")),
        "high": F.when(last & (fac > 1), F.greatest(F.col("high"), new_close)).otherwise(F.col("high")),
    })
    scored = feats.features_trend(grid.drop("_rk"), keys=("ticker", "factor"))
    latest = grid.filter(last).select("ticker", "factor", "ts", "close")
    return latest.join(scored.select("ticker", "factor", "ts", "score"), ["ticker", "factor", "ts"], "left").select("ticker", "ts", "factor", "close", "score")
