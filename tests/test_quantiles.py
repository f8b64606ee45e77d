"""Exact grouped quantiles checked against NumPy on rows the test builds."""

import numpy as np
import pytest

from tickwise.operators import stats


def test_quantiles_equal_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(11)
    rows = []
    # Group "hot" holds a third of the rows and spans several range partitions.
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{i % 7}"
        v = float(np.round(rng.normal(), 1)) if i % 5 else float(rng.normal())
        rows.append((g, v))
    rows += [("hot", None), ("nulls_only", None), ("single", 4.5), ("pair", 1.0), ("pair", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r.g: r._q for r in stats.quantiles(df, ["g"], "v", probs).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        if vals.size:
            want[g] = list(np.percentile(vals, [p * 100 for p in probs], method="linear"))
    assert set(got) == set(want)
    for g, q in want.items():
        assert got[g] == pytest.approx(q, rel=1e-12, abs=1e-12)


def test_global_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 3, 3, 9, 7]], "v double")
    got = stats.quantiles(df, [], "v", (0.25, 0.5, 0.75)).collect()[0]._q
    assert got == pytest.approx(list(np.percentile([5, 1, 3, 3, 9, 7], [25, 50, 75])))
