"""Recurrent indicators, holdings and feature windows against plain loops over each ticker's bars."""

from collections import defaultdict

import numpy as np
import pytest

from tickwise.plans import prep, series, study, trading
from tickwise.sources import bars
from tickwise.tables import MEASURES


def by_ticker(df):
    rows = defaultdict(list)
    for r in df.collect():
        rows[r.ticker].append(r)
    return {t: sorted(v, key=lambda r: r.ts) for t, v in rows.items()}


def assert_series(df, column, want):
    got = {t: [r[column] for r in v] for t, v in by_ticker(df).items()}
    assert got.keys() == want.keys() and any(x is not None for v in want.values() for x in v)
    for t, values in want.items():
        assert got[t] == [None if x is None else pytest.approx(x, rel=1e-7, abs=1e-7) for x in values], t


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return by_ticker(bars.bars(spark, odd_dir))


@pytest.fixture(scope="module")
def strength(spark, odd_dir):
    return by_ticker(series.rsi(spark, odd_dir))


def test_kama(spark, odd_dir, history):
    want = {}
    for t, rows in history.items():
        c, k = [r.close for r in rows], None
        want[t] = []
        for i in range(len(c)):
            if i == 9:
                k = c[i]
            elif i > 9:
                path = sum(abs(c[j] - c[j - 1]) for j in range(i - 9, i + 1))
                ratio = abs(c[i] - c[i - 10]) / path if path else 0
                k += (ratio * (2 / 3 - 2 / 31) + 2 / 31) ** 2 * (c[i] - k)
            want[t].append(k)
    assert_series(series.kama(spark, odd_dir), "kama_10_close", want)


def test_pvo_skips_missing_volumes(spark, odd_dir, history):
    def smooth(values, n):
        y, seen, out = None, 0, []
        for x in values:
            if x is not None:
                y, seen = x if y is None else y + 2 / (n + 1) * (x - y), seen + 1
            out.append(y if seen >= n else None)
        return out

    want = {}
    for t, rows in history.items():
        volumes = [r.volume for r in rows]
        want[t] = [100 * (f - s) / s if s else None for f, s in zip(smooth(volumes, 12), smooth(volumes, 26))]
    assert any(r.volume is None for rows in history.values() for r in rows)
    assert_series(series.pvo(spark, odd_dir), "pvo_26_12_9_volume", want)


def test_stochrsi(spark, odd_dir, strength):
    want = {}
    for t, rows in strength.items():
        r, want[t] = [x.rsi_14_close for x in rows], []
        for i in range(len(r)):
            frame = r[i - 13:i + 1] if i >= 13 else [None]
            full = None not in frame and max(frame) > min(frame)
            want[t].append((r[i] - min(frame)) / (max(frame) - min(frame)) if full else None)
    assert_series(series.stochrsi(spark, odd_dir), "stochrsi_14_close", want)


def test_holdings_orders(spark, odd_dir, strength):
    bands, want = by_ticker(series.bollinger(spark, odd_dir)), set()
    for t, rows in strength.items():
        held = 0
        for i, (r, b) in enumerate(zip(rows, bands[t])):
            rsi, band, before = r.rsi_14_close, b.bbands_20_close, held
            if rsi is not None and band is not None:
                held = 100 if rsi < 30 and band < 0 else 0 if rsi > 70 and band > 1 else held
            if i:
                want.add((t, r.ts, held, held - before))
    got = [tuple(r) for r in trading.holdings_orders(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[3] for r in got)


def test_feature_windows_and_scaling(spark, odd_dir, history):
    columns = ("close", "pctChange_close", "sma_2_close", "volatility_10_adjclose")
    features = by_ticker(prep.inverse_scale(spark, odd_dir))
    closes = {(t, r.ts): r.close for t, rows in history.items() for r in rows}
    want = {(t, v[i].ts): ([[r[c] for c in columns] for r in v[i - 2:i + 1]], v[i + 1].close)
            for t, v in features.items() for i in range(2, len(v) - 1)}
    got = {(r.ticker, r.ts): (r.seq, r.target) for r in prep.sequence_windows(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and got
    for key, (seq, target) in got.items():
        assert np.allclose(seq, want[key][0], rtol=1e-7, atol=1e-7) and target == pytest.approx(want[key][1])
        assert seq[-1][0] == closes[key]


def test_vif(spark, odd_dir):
    x = np.array(study.labeled_table(spark, odd_dir).select(*MEASURES).dropna().collect(), float)
    gram = x.T @ x
    want = np.diag(gram) * np.diag(np.linalg.inv(gram))
    got = {r.column_name: r for r in study.vif(spark, odd_dir).collect()}
    assert [got[m].vif for m in MEASURES] == pytest.approx(list(want), rel=1e-5)
    assert {m for m in MEASURES if got[m].drop} == {MEASURES[i] for i in np.argsort(-want)[:2]}
