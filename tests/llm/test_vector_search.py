"""Top-k search against a plain scan of all vectors."""

import math

import numpy as np

from tickwise.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, Score string"


def plain(rows, k):
    ints = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in ints if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q and len(v) == len(ints[q]))
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def rows_of():
    rng = np.random.default_rng(4)
    near = rng.normal(size=(6, 16))
    rows = [(i, (near[i % 6] + 0.05 * rng.normal(size=16)).astype(np.float32).tolist(), None) for i in range(700)]
    rows += [(i + 1000, rows[i][1], None) for i in range(0, 200)]  # equal vectors tie
    return rows + [(2000, None, None), (2050, [1.0] * 15 + [None], None), (2100, [math.inf] * 16, None), (2150, [0.0] * 16, None),
                   (2200, [1.0, 2.0], None), (2201, [3.0, 1.0], None), (2250, [], None), (2251, [math.nan] * 2, None)]


def test_equals_plain_scan(spark):
    rows = rows_of()
    df = spark.createDataFrame(rows, SCHEMA)
    for k, block in ((5, 64), (3, 4096)):
        got = [tuple(r) for r in vs.top_k(df, df.where("vec_id % 50 = 0"), k, block).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, k)


def test_queries_are_not_broadcast(spark):
    df = spark.createDataFrame(rows_of(), SCHEMA)
    plan = vs.top_k(df, df.where("vec_id % 50 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_numbers_too_large_for_16_bits(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], None), (1, [128.0, -3.0], None), (2, [-128.0, 5000.0], None)], SCHEMA)
    assert [tuple(r) for r in vs.top_k(df, df.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 2, 65536 * (10000 - 128)), (0, 2, 1, 65536 * 122)]


def test_few_vectors_are_read(monkeypatch):
    rng = np.random.default_rng(0)
    exact = np.floor(256 * rng.normal(size=(4000, 8)))
    low, ids = exact.min(0), np.arange(4000)
    step = (exact.max(0) - low) / vs.CELLS
    guess = (np.minimum((exact - low) // step, 15) * step + low + step / 2) @ exact[7]
    read = []

    class Counted:
        def __getitem__(self, at):
            read.append(len(at))
            return exact[at]

    best = vs.best_in_block(exact[7], 7, ids, Counted(), guess, np.abs(exact[7]) @ (step / 2), 5)
    want = sorted((-s, i) for i, s in enumerate((exact @ exact[7]).tolist()) if i != 7)[:5]
    assert best == [(-s, i) for s, i in want] and sum(read) < 2000


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vs.top_k(empty, empty).count() == 0
