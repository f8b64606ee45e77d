"""Pairwise correlations against a plain computation per group and pair."""

import itertools

import numpy as np

from tickwise.operators import stats


def test_correlations_equal_a_plain_computation(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key in ("A", "B", None):
        for i in range(60):
            a = rng.normal()
            rows.append((key, 1e6 + a, a + rng.normal() if rng.random() > 0.2 else None, 0.1, int(rng.random() > 0.5), 1.0 if key == "A" and i == 3 else None))
    columns = ["a", "b", "same", "flag", "rare"]
    df = spark.createDataFrame(rows, "key string, a double, b double, same double, flag int, rare double").repartition(5)
    sums = stats.pair_sums(df, columns, ["key"])
    assert sums.count() == 3

    def plain(part, i, j):
        both = [(r[i + 1], r[j + 1]) for r in part if r[i + 1] is not None and r[j + 1] is not None]
        x, y = np.array(both, float).reshape(-1, 2).T
        return round(float(np.corrcoef(x, y)[0, 1]), 6) if len(x) > 1 and np.ptp(x) and np.ptp(y) else None

    for keys, parts in (((), {(): rows}), (("key",), {(k,): [r for r in rows if r[0] == k] for k in ("A", "B", None)})):
        got = {tuple(r)[:-1]: r.corr if r.corr is None else round(r.corr, 6) for r in stats.correlation_matrix(df, columns, keys).collect()}
        want = {(*key, columns[i], columns[j]): plain(part, i, j) for key, part in parts.items() for i, j in itertools.product(range(5), repeat=2)}
        assert got == want
    assert {r.corr for r in stats.correlation_matrix(df.limit(0), columns).collect()} == {None}
