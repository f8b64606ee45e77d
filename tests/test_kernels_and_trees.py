"""Kernel classifiers, the exact regression tree and the curve backtest against plain NumPy on rows the tests make."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators import curve_trading, kernels
from tickwise.operators.models import split_rows
from tickwise.operators.regression_tree import regression_tree


def rings(spark, n=600):
    """Two concentric rings; a row is W on the inner one."""
    rng = np.random.default_rng(4)
    inner, turn = rng.random(n) < 0.5, rng.random(n) * 2 * np.pi
    size = np.where(inner, 1.0, 2.0) + rng.normal(0, 0.1, n)
    return spark.createDataFrame([(i, "W" if w else "L", float(w), float(s * np.cos(t)), float(s * np.sin(t)))
                                  for i, (w, s, t) in enumerate(zip(inner, size, turn))], "sample_id long, outcome string, label double, a double, b double")


def test_only_curved_borders_part_rings(spark):
    rows = rings(spark)
    got = kernels.kernel_classify(rows, ["a", "b"]).toPandas()
    test = {r.sample_id for r in split_rows(rows)[1].collect()}
    right = (got["outcome"] == got["prediction"]).groupby(got["kernel"]).mean()
    assert right["rbf"] > 0.98 and right["sigmoid"] < 0.8
    for _, part in got.groupby("kernel"):
        assert sorted(part["sample_id"]) == sorted(test)
        assert len(part[["c", "gamma", "cv_accuracy"]].drop_duplicates()) == 1
    assert abs(got.loc[got["kernel"] == "rbf", "cv_accuracy"].iloc[0] - 1) < 0.02


def test_borders_equal_the_kernel_machine_itself(spark):
    """With every row as a landmark, the fit minimises the loss over all functions that the kernel spans."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(60, 3))
    side = np.where(x[:, 0] * x[:, 1] + 0.3 * rng.normal(size=60) > 0, 1.0, -1.0)
    points = spark.createDataFrame([(list(map(float, r)), float(s), i % 5) for i, (r, s) in enumerate(zip(x, side))], "x array<double>, side double, fold int")
    columns = kernels.kernel_columns("rbf", 0.1, x)
    (got,), _ = kernels.fit_borders(points.repartition(3), [columns], [kernels.Border(0, 5.0, 2)], steps=15)
    kernel, seen = kernels.KERNELS["rbf"](x, x, 0.1), np.arange(60) % 5 != 2
    weight, base = np.zeros(60), 0.0
    values = columns.of(x) @ got
    short = np.where(seen, np.maximum(1 - side * values, 0), 0)
    # at the optimum, each row pulls on the border in proportion to how far it falls short of its margin
    weight, base = 5.0 * side * short, got[-1]
    assert kernel @ weight + base == pytest.approx(values, abs=1e-4)
    assert abs((side * short).sum()) < 1e-4


def plain_tree(x, y, depth, node=1):
    sse = lambda v: float(((v - v.mean()) ** 2).sum())
    best = None
    for j in range(x.shape[1]):
        values = np.unique(x[:, j])
        for t in (values[1:] + values[:-1]) / 2:
            left = x[:, j] <= t
            error = sse(y[left]) + sse(y[~left])
            if best is None or error < best[0] - 1e-9:
                best = (error, j, t)
    if depth == 0 or best is None or best[0] > sse(y) - 1e-9:
        return {node: (None, None, len(y), y.mean(), sse(y))}
    left = x[:, best[1]] <= best[2]
    return {node: (f"m{best[1]}", best[2], len(y), y.mean(), sse(y))} | plain_tree(x[left], y[left], depth - 1, 2 * node) | plain_tree(
        x[~left], y[~left], depth - 1, 2 * node + 1)


@pytest.mark.parametrize("seed,depth,levels", [(1, 2, 6), (2, 3, 50), (3, 2, 2), (4, 2, 1)])
def test_tree_equals_plain_search(spark, seed, depth, levels):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, levels, size=(90, 4)) / 4
    x[:, 3] = x[:, 1]  # ties between measures
    y = (x[:, 1] + rng.random(90) > levels / 8).astype(float)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], ["m0", "m1", "m2", "m3", "y"])
    got = {r.node: tuple(r)[1:] for r in regression_tree(rows, ["m0", "m1", "m2", "m3"], "y", depth).collect()}
    want = plain_tree(x, y, depth)
    assert got.keys() == want.keys()
    for node, (name, threshold, *numbers) in want.items():
        assert got[node][:2] == (name, threshold) and got[node][2:] == pytest.approx(numbers, abs=1e-9)
    assert regression_tree(rows.limit(0), ["m0", "m1"], "y").count() == 0


def test_curve_backtest_equals_refitting_every_bar(spark):
    rng = np.random.default_rng(5)
    days = pd.bdate_range("2012-01-02", periods=90)
    rows = [(t, d.date(), float(p)) for t, n in (("A", 90), ("B", 20)) for d, p in zip(days[:n], 50 * np.exp(rng.normal(0, 0.03, n).cumsum()))]
    df = spark.createDataFrame(rows, "ticker string, ts date, close double")
    run = lambda part: curve_trading.curve_backtest(part, warmup=30, harmonics=1, move=0.3).toPandas().sort_values(["ticker", "ts"], ignore_index=True)
    got = run(df)
    assert got.loc[got["ticker"] == "B", "expected"].isna().all()
    mine, close = got[got["ticker"] == "A"].reset_index(drop=True), np.array([r[2] for r in rows if r[0] == "A"])
    number = np.array([(d - pd.Timestamp("1970-01-01")).days for d in days], float)
    terms = lambda n: np.array([*(float((n + 3) % 7 == k) for k in range(5)), n / 1000, np.sin(2 * np.pi * n / 365.25), np.cos(2 * np.pi * n / 365.25)])
    held, value = 0, 100_000.0
    for i in range(90):
        if i:
            value *= 1 + held * (close[i] / close[i - 1] - 1)
        expected = None
        if i >= 29:
            fit = np.linalg.lstsq(np.array([terms(n) for n in number[:i + 1]]), close[:i + 1], rcond=None)[0]
            ahead = number[i] + (3 if days[i].weekday() == 4 else 1)
            expected = (terms(ahead) @ fit / (terms(number[i]) @ fit) - 1) * 100
            held = 1 if expected > 0.3 else 0 if expected < -0.3 else held
            assert mine["expected"][i] == pytest.approx(expected, abs=1e-6)
        else:
            assert pd.isna(mine["expected"][i])
        assert (mine["position"][i], mine["value"][i], mine["buy_hold"][i]) == (held, pytest.approx(value), pytest.approx(100_000 * close[i] / close[0]))
    assert 0 < mine["position"].sum() < 61
    pd.testing.assert_frame_equal(run(df.filter(F.col("ts") < "2012-04-01")), got[got["ts"] < pd.Timestamp("2012-04-01").date()].reset_index(drop=True))
