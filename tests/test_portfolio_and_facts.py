"""The portfolio, the learned lexicon and the facts known at each bar against plain loops over the same tables."""

import html
import re
from collections import defaultdict
from datetime import datetime, time, timedelta
from statistics import mean

import pytest

from tickwise.operators import news as nw
from tickwise.operators import portfolio
from tickwise.plans import trading
from tickwise.sources import bars


@pytest.fixture(scope="module")
def prices(spark, odd_dir):
    """(date, close) of each ticker in date order."""
    rows = defaultdict(list)
    for r in bars.bars(spark, odd_dir).select("ticker", "ts", "close").collect():
        rows[r.ticker].append((r.ts, r.close))
    return {t: sorted(v, key=lambda b: b[0]) for t, v in rows.items()}


def test_portfolio_follows_every_position(spark, odd_dir, prices):
    ledger = trading._ledger(spark, odd_dir, keep_open=True).collect()
    closed = trading.trade_ledger(spark, odd_dir).collect()
    assert sorted((r for r in ledger if r.exit_ts), key=str) == sorted(closed, key=str) and len(ledger) > len(closed)
    days = {ts: [] for rows in prices.values() for ts, _ in rows}
    for trade in ledger:
        last = None
        for ts, close in prices[trade.ticker]:
            good = close is not None and close > 0
            if ts > trade.entry_ts and (trade.exit_ts is None or ts <= trade.exit_ts):
                change = (close / last - 1) * 100 if good and last else 0.0
                days[ts].append((trade.side, change if trade.side == "long" else -change))
            last = close if good else last
    value = top = 100_000.0
    got = {r.ts: r for r in trading.portfolio_backtest(spark, odd_dir).collect()}
    assert got.keys() == days.keys()
    for ts in sorted(days):
        sides, returns = [s for s, _ in days[ts]], [r for _, r in days[ts]]
        value *= 1 + (mean(returns) if returns else 0) / 100
        top = max(top, value)
        assert (got[ts].n_long, got[ts].n_short) == (sides.count("long"), sides.count("short"))
        assert (got[ts].value, got[ts].drawdown) == (pytest.approx(value), pytest.approx((value / top - 1) * 100, abs=1e-7))


def test_bad_ticks_return_nothing(spark):
    day = datetime(2020, 1, 1).date()
    rows = [("A", day + timedelta(i), c) for i, c in enumerate((10.0, 0.0, 11.0, None, 5.5, 6.0))]
    held = portfolio.held_returns(spark.createDataFrame(rows, "ticker string, ts date, close double"), spark.createDataFrame(
        [("A", day, day + timedelta(4), "short")], "ticker string, entry_ts date, exit_ts date, side string"))
    got = [(r.side, round(r.bar_return, 6)) for r in held.orderBy("ts").collect()]
    assert got[1:5] == [("short", 0.0), ("short", -10.0), ("short", 0.0), ("short", 50.0)] and got[0][0] is got[5][0] is None


def test_words_of_marked_up_titles(spark):
    rows = [("Profit &amp; L&ouml;sung: Here's PROFIT", "", 2.0), ("profit", None, -1.0), ("unpriced", "", None)]
    got = {r.word: r.n_items for r in nw.learn_lexicon(spark.createDataFrame(rows, "title string, summary string, move double")).collect()}
    assert got == {"profit": 2, "lösung": 1, "here": 1, "s": 1}
