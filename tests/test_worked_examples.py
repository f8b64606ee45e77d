"""Small hand-checked cases: warm-up lengths, ties, zero bases and rule counting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickwise.functions.series import mean_rose_expr, series_window, signed_return
from tickwise.operators import features as feats
from tickwise.operators import indicators as ind
from tickwise.operators import news as nw
from tickwise.operators import stats
from tickwise.operators import trades as tr

CLOSES = [10, 11, 11, 9, 12, 15, 12, 13]


def _bars(spark, closes=CLOSES, ticker="AAA", start=dt.date(2020, 1, 1)):
    rows = [(ticker, start + dt.timedelta(days=i), float(c), float(c) + 1, float(c) - 1, float(c), float(c), 100)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, ts date, open double, high double, low double, close double, "
                                       "adjclose double, volume bigint")


def _col(df, name):
    return [r[name] for r in df.orderBy("ticker", "ts").select(name).collect()]


def _approx(got, want, tol=1e-4):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, abs=tol)


def test_zero_base_and_interleaved_tickers(spark):
    a = _bars(spark, [0, 5, 5, 0, 3], "AAA")
    b = _bars(spark, [7, 6, 8, 8, 9], "BBB")
    df = ind.pct_change(ind.is_up(a.unionByName(b).repartition(3), ["close"]), ["close"])
    rows = {(r.ticker, r.ts): r for r in df.collect()}
    got_a = [rows[("AAA", dt.date(2020, 1, 1) + dt.timedelta(days=i))] for i in range(5)]
    assert [r.isUp_close for r in got_a] == [0, 1, 0, 0, 1]
    assert [r.pctChange_close for r in got_a][:2] == [None, None]
    got_b = [rows[("BBB", dt.date(2020, 1, 1) + dt.timedelta(days=i))] for i in range(5)]
    assert [r.isUp_close for r in got_b] == [0, 0, 1, 0, 1]


def test_short_series_and_constant_series(spark):
    df = ind.bollinger(ind.sma(_bars(spark, [5, 5]), "close", [3]), "close", 2)
    assert _col(df, "sma_3_close") == [None, None]
    assert _col(df, "bbands_2_close") == [None, None]


def test_signed_return(spark):
    df = spark.createDataFrame([(100.0, 125.0), (100.0, 80.0)], "a double, b double")
    out = df.select(signed_return("a", "b", "long").alias("l"), signed_return("a", "b", "short").alias("s")).collect()
    assert [round(r.l, 6) for r in out] == [25.0, -25.0]
    assert round(out[1].s, 6) == 25.0


def test_check_day(spark):
    # Tuesday 19:59, Tuesday 20:05, Friday 20:18, Sunday.
    ts = ["2019-03-05 19:59:00", "2019-03-05 20:05:00", "2019-03-08 20:18:00", "2019-03-10 10:00:00"]
    df = spark.createDataFrame([(t,) for t in ts], "t string").select(F.to_timestamp("t").alias("t"))
    got = [r.d for r in df.select(nw.check_day("t").alias("d")).collect()]
    assert got == [dt.date(2019, 3, 5), dt.date(2019, 3, 6), dt.date(2019, 3, 11), dt.date(2019, 3, 11)]


def test_bracket_outcome(spark):
    # Entry 100 with five-bar ranges whose best/worst moves are (4, -1), (4, -3), (2, -1).
    def series(hi, lo, t):
        return [(t, dt.date(2020, 1, 1) + dt.timedelta(days=i), 100.0, float(100 + hi) if i == 1 else 100.0,
                 float(100 + lo) if i == 2 else 100.0, 100.0, 100.0, 1) for i in range(5)]
    rows = series(4, -1, "A") + series(4, -3, "B") + series(2, -1, "C")
    df = spark.createDataFrame(rows, "ticker string, ts date, open double, high double, low double, close double, "
                                     "adjclose double, volume bigint")
    exc = tr.trade_excursions(df, F.col("ts") == F.lit(dt.date(2020, 1, 1)))
    got = {r.ticker: r.trade_pl for r in exc.collect()}
    assert got == {"A": 3, "B": -3, "C": 0}


def test_prune_correlated(spark):
    corr = spark.createDataFrame(
        [("a", "b", 0.95), ("b", "c", 0.95), ("a", "c", 0.85), ("b", "a", 0.95), ("c", "b", 0.95), ("c", "a", 0.85)],
        "col_a string, col_b string, corr double")
    got = {r.column_name: r.keep for r in stats.prune_correlated(corr, ["a", "b", "c"]).collect()}
    assert got == {"a": True, "b": False, "c": False}
    neg = spark.createDataFrame([("a", "b", -1.0), ("b", "a", -1.0)], "col_a string, col_b string, corr double")
    assert {r.column_name: r.keep for r in stats.prune_correlated(neg, ["a", "b"]).collect()} == {"a": True, "b": True}


def test_wide_features_shape(spark):
    closes = [100 + (i * 7919 % 13) - 6 for i in range(160)]
    df = feats.features_wide(_bars(spark, closes))
    assert len(feats.WIDE_FEATURES) == 94 and len(feats.WIDE_FLAGS) == 36
    assert df.count() == 160 - 112


def test_mean_rose_is_exact_on_ties(spark):
    # Three-bar means: 0.2, 0.2 (a tie that summation order can break), then higher, then lower.
    closes = [0.1, 0.2, 0.3, 0.1, 0.5, 0.05]
    rows = [("T", dt.date(2020, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "ticker string, ts date, close double")
    got = [r.up for r in df.select("ts", mean_rose_expr("close", 3, series_window()).alias("up")).orderBy("ts").collect()]
    assert got == [0, 0, 0, 0, 1, 0]
