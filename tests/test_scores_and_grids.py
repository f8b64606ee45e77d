"""Crossover grids, lexicon scores, eliminations and class reports against plain loops over small tables."""

import math
import random
import re

import numpy as np
import pytest

from tickwise.operators import models as ml
from tickwise.operators import news as nw
from tickwise.operators import trades as tr


def test_strategy_grid_equals_a_plain_loop(spark):
    rng = random.Random(5)
    series = {}
    for ticker, n in (("A", 90), ("B", 40), ("C", 3)):
        price = 100.0
        series[ticker] = [price := price * rng.uniform(0.93, 1.08) for _ in range(n)]
    series["A"][50] = 0.0  # a bad tick
    df = spark.createDataFrame([(t, i, p) for t, ps in series.items() for i, p in enumerate(ps)], "ticker string, ts int, close double").repartition(3)
    got = {(r.ticker, r.fast, r.slow): r for r in tr.strategy_grid(df, (3, 5), (5, 8)).collect()}
    for ticker, prices in series.items():
        values = {}
        for fast, slow in ((3, 5), (3, 8), (5, 8)):
            value, held = 100_000.0, 0
            for i, price in enumerate(prices):
                if i and prices[i - 1]:
                    value *= 1 + held * (price / prices[i - 1] - 1)
                means = [sum(prices[i + 1 - n:i + 1]) / n if i + 1 >= n else None for n in (fast, slow)]
                held = int(None not in means and means[0] > means[1])
            values[fast, slow] = value
            row = got[ticker, fast, slow]
            assert row.final_value == pytest.approx(value) and row.buy_hold == pytest.approx(100_000 * prices[-1] / prices[0])
        order = sorted(values, key=lambda pair: (-round(values[pair], 6), pair))
        assert [got[ticker, *pair].rank for pair in order] == [1, 2, 3]
    assert len(got) == 9


def test_words_of_stored_news_are_not_broadcast(spark, tmp_path):
    rows = [(1, "A", None, "gain", "a loss"), (2, "B", None, None, "")]
    spark.createDataFrame(rows, "article_id long, stock string, published_at timestamp, title string, summary string").write.parquet(f"{tmp_path}/news")
    scored = nw.news_sentiment(spark.read.parquet(f"{tmp_path}/news"), nw.lexicon_frame(spark))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Inner, BuildRight") == 2 and "BuildLeft" not in plan
    assert {r.article_id: (r.title_sum, r.summary_sum) for r in scored.collect()} == {1: (0.5, -0.6), 2: (0.0, 0.0)}


def test_lexicon_scores_equal_a_plain_sum(spark):
    lexicon = {"gain": 2.0, "loss": -3.0, "don't": -1.0, "été": 0.5}
    # headlines made up for the test
    texts = ["Gain, gain & LOSS", "again no gains", None, "", "Don't fear l'été été", "loss" * 3, "loss-loss"]
    rows = [(i, "X", None, t, texts[-1 - i]) for i, t in enumerate(texts)]
    news = spark.createDataFrame(rows, "article_id long, stock string, published_at timestamp, title string, summary string")
    got = {r.article_id: r for r in nw.news_sentiment(news, nw.lexicon_frame(spark, lexicon.items())).collect()}
    for i, _, _, *both in rows:
        for field, text in zip(("title", "summary"), both):
            total = sum(lexicon.get(w, 0) for w in re.findall(r"[^\W\d_']+(?:'[^\W\d_']*)*", (text or "").lower()))
            assert got[i][f"{field}_sum"] == total
            assert got[i][f"sentiment_{field}"] == pytest.approx(total / math.sqrt(total * total + 15))


def test_backward_elimination_removes_the_weakest_first(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 5))
    y = 2 * x[:, 0] - x[:, 3] + 0.5 * rng.normal(size=300)
    names = [f"m{i}" for i in range(5)]
    rows = spark.createDataFrame([(*map(float, v), float(t)) for v, t in zip(x, y)], ", ".join(f"{n} double" for n in names) + ", label double")
    left, removed = list(range(5)), {}
    while left:
        a = x[:, left]
        coef = np.linalg.lstsq(a, y, rcond=None)[0]
        error = ((y - a @ coef) ** 2).sum() / (len(y) - len(left))
        t = np.abs(coef / np.sqrt(error * np.diag(np.linalg.inv(a.T @ a))))
        if t.min() > 1.968:  # a p-value of 0.05 at about 297 degrees of freedom
            break
        removed[names[left.pop(int(t.argmin()))]] = len(removed) + 1
    got = ml.backward_elimination(rows, names).collect()
    assert {r.column_name: r.removed_step for r in got if not r.kept} == removed and removed
    assert all((r.p_value <= 0.05) == r.kept for r in got)


def test_class_reports_equal_plain_counts(spark):
    rng = random.Random(1)
    pairs = [(rng.choice("WWL"), rng.choice("WL")) for _ in range(50)]
    pred = spark.createDataFrame(pairs, "outcome string, prediction string")
    assert {(r.actual, r.predicted): r.n for r in ml.confusion_matrix(pred).collect()} == {(a, p): pairs.count((a, p)) for a in "WL" for p in "WL"}
    for r in ml.classification_report(pred).collect():
        c = r["class"]
        hits, said, real = pairs.count((c, c)), sum(p == c for _, p in pairs), sum(a == c for a, _ in pairs)
        assert (r.precision, r.recall, r.support) == (pytest.approx(hits / said), pytest.approx(hits / real), real)
        assert r.f1 == pytest.approx(2 * hits / (said + real)) and r.accuracy == pytest.approx(sum(a == p for a, p in pairs) / 50)
    never = spark.createDataFrame([("W", "W")], "outcome string, prediction string")
    assert {r["class"]: r.precision for r in ml.classification_report(never).collect()} == {"W": 1.0, "L": None}
