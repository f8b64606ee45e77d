"""Events beside price series against plain loops."""

import math
from bisect import bisect_left
from collections import defaultdict
from statistics import mean

import pytest

from tickwise.operators import news as nw
from tickwise.plans import news
from tickwise.sources import bars


@pytest.fixture(scope="module")
def prices(spark, odd_dir):
    """(dates, closes) of each ticker in date order, without zero closes."""
    rows = defaultdict(list)
    for r in bars.bars(spark, odd_dir).filter("close > 0").select("ticker", "ts", "close").collect():
        rows[r.ticker].append((r.ts, r.close))
    return {t: tuple(zip(*sorted(v))) for t, v in rows.items()}


def test_sentiment_backtest(spark, odd_dir, prices):
    scores = defaultdict(lambda: defaultdict(list))
    for r in news.clean_news(spark, odd_dir).withColumn("day", nw.check_day("published_at")).collect():
        dates = prices.get(r.stock, ((), ()))[0]
        if r.day and r.sentiment_title is not None and (i := bisect_left(dates, r.day)) < len(dates):
            scores[r.stock][i].append(r.sentiment_title)
    got = {r.ticker: r for r in news.sentiment_backtest(spark, odd_dir).collect()}
    assert got.keys() == scores.keys() and got
    for ticker, items in scores.items():
        closes, position, value, buys, sells = prices[ticker][1], 0, 100_000.0, 0, 0
        for i, close in enumerate(closes):
            value *= 1 + position * (close / closes[i - 1] - 1) if i else 1
            score = round(math.fsum(items[i]) / len(items[i]), 6) if i in items else 0
            new = 1 if score >= 0.2 else 0 if score <= -0.2 else position
            buys, sells, position = buys + (new > position), sells + (new < position), new
        r = got[ticker]
        assert (r.n_items, r.buys, r.sells) == (sum(map(len, items.values())), buys, sells)
        assert r.final_value == pytest.approx(value) and r.buy_hold == pytest.approx(100_000 * closes[-1] / closes[0])
