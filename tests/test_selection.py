"""Choosing columns, rows and rules, against plain loops."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tickwise.operators import datasets as ds
from tickwise.operators.features import SIX_FLAGS
from tickwise.plans import mining, series, study


def test_select_features(spark, odd_dir):
    chosen, table = study.select_features(spark, odd_dir), study.labeled_table(spark, odd_dir)
    means = [c for c in table.columns if c.endswith("_mean")]
    assert chosen.columns == ["outcome", *means] and len(means) == 8
    assert Counter(map(repr, chosen.collect())) == Counter(map(repr, table.select("outcome", *means).collect()))
    with pytest.raises(ValueError, match="gap_maen"):
        ds.select_features(table, ["outcome"], [("gap_maen", "drawdown_mean")])


def test_sample_rows_ignores_order_and_partitions(spark, odd_dir):
    table = study.labeled_table(spark, odd_dir)
    drawn = Counter(map(repr, study.sample_rows(spark, odd_dir).collect()))
    again = Counter(map(repr, ds.sample_rows(table.orderBy("gap_mean").repartition(7)).collect()))
    assert drawn == again and drawn.total() == 5
    assert drawn <= Counter(map(repr, table.collect()))


def test_sample_rows_gives_copies_their_share(spark):
    rows = spark.createDataFrame([("a",)] * 6 + [("b",), (None,)], "x string")
    assert ds.sample_rows(rows, 20).count() == 8
    draws = [ds.sample_rows(rows, 1, seed).first().x for seed in range(60)]
    assert 33 <= draws.count("a") <= 56  # three quarters of the draws, within 3.5 deviations
    assert ds.sample_rows(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def flagged(spark, odd_dir):
    """Each ticker's bars in date order with their flags and the next bar's close flag."""
    rows = defaultdict(list)
    for r in series.flag_score(spark, odd_dir).collect():
        rows[r.ticker].append(r)
    for ticker, v in rows.items():
        v.sort(key=lambda r: r.ts)
        rows[ticker] = list(zip(v, [r.isUp_close for r in v[1:]] + [None]))
    return rows


def test_rule_filter(spark, odd_dir, flagged):
    want = set()
    for ticker, rows in flagged.items():
        n = len(rows) - 1
        want |= {(ticker, r.ts, i, 1, 1, 1) for i, (r, y) in enumerate(rows[:n])
                 if i >= n - 100 and r.isUp_close == r.isUp_volume == y == 1}
    got = [tuple(r) for r in mining.rule_filter(spark, odd_dir).collect()]
    assert len(got) == len(want) > 0 and set(got) == want
