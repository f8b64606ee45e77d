"""A caller's recipe runs by its steps' order, skips what exists and names what is missing."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tickwise.operators import features as feats


def test_recipe_equals_a_plain_loop_in_any_order(spark):
    rng = random.Random(3)
    data = [(t, i, rng.uniform(5, 9), rng.choice([1.0, 2.0, 5.0]), rng.uniform(1, 9)) for t in ("A", "B") for i in range(12)]
    df = spark.createDataFrame(data, "ticker string, ts int, high double, low double, close double").repartition(3)
    steps = [feats.is_up_step(40, "range"), feats.mean_step(10, "close", 3), feats.pct_change_step(30, "range"), feats.mean_step(50, "close", 3),
             feats.Step(20, "range", ("high", "low"), lambda w: F.col("high") - F.col("low")), feats.Step(60, "close", (), lambda w: F.lit(0.0))]
    want = []
    for _, rows in itertools.groupby(data, key=lambda r: r[0]):
        rows = list(rows)
        spread = [high - low for _, _, high, low, _ in rows]
        for i, (ticker, ts, *_, close) in enumerate(rows):
            mean = sum(r[4] for r in rows[i - 2:i + 1]) / 3 if i >= 2 else None
            change = (spread[i] / spread[i - 1] - 1) * 100 if i and spread[i - 1] else None
            up = int(i > 0 and (0 < spread[i - 1] < spread[i] or spread[i - 1] == 0 < spread[i]))
            want.append((ticker, ts, close, mean, spread[i], change, up))
    for order in (steps, steps[::-1]):
        got = feats.add_features(df, order).select("ticker", "ts", "close", "ema_3_close", "range", "pctChange_range", "isUp_range").collect()
        assert [tuple(r) for r in sorted(got)] == [tuple(v if not isinstance(v, float) else pytest.approx(v) for v in r) for r in want]


def test_a_step_that_reads_too_early_names_the_column(spark):
    df = spark.createDataFrame([("A", 1, 2.0)], "ticker string, ts int, close double")
    late = feats.Step(9, "double", ("close",), lambda w: 2 * F.col("close"))
    with pytest.raises(ValueError, match="'double'"):
        feats.add_features(df, [late, feats.is_up_step(5, "double")])
    assert feats.add_features(df, []).columns == df.columns
