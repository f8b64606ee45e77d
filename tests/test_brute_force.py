"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import itertools
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from tickwise.operators import features as feats
from tickwise.operators import trades as tr
from tickwise.plans import landing, mining, series, trading
from tickwise.plans.series_sql import CLEAN_BARS_SQL


def _clean(data_dir) -> pd.DataFrame:
    return run_sql(CLEAN_BARS_SQL, data_dir).sort_values(["ticker", "ts"]).reset_index(drop=True)


def _six_flags(bars: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in bars.groupby("ticker", sort=True):
        g = g.sort_values("ts").copy()
        for c in feats.SIX_UP_FIELDS:
            v = g[c].astype("float").to_numpy()
            prev = np.concatenate([[np.nan], v[:-1]])
            g[f"isUp_{c}"] = np.where((~np.isnan(v)) & (~np.isnan(prev)) & (v > prev), 1, 0)
        out.append(g)
    return pd.concat(out)


def test_fold_signals_equal_plain_matching(spark, small_dir):
    bars = _six_flags(_clean(small_dir))
    flags = list(feats.SIX_FLAGS)
    combos = [list(c) for k in (1, 2, 3) for c in itertools.combinations(range(6), k)]
    want = {}
    for t, g in bars.groupby("ticker"):
        x, ts = g[flags].to_numpy(), list(g["ts"])
        lab = np.concatenate([g["isUp_close"].to_numpy()[1:], [-1]])
        n, f = len(g), 0
        while 100 + 5 * f < n:
            lo = 5 * f
            xs, ys = x[lo:lo + 99], lab[lo:lo + 99]
            sides = {"long": [], "short": []}
            for c in combos:
                for v, hit_v in ((1, 1), (0, 0)):
                    m = (xs[:, c] == v).all(axis=1)
                    h, tot = int((m & (ys == hit_v)).sum()), int(m.sum())
                    if h == 0:
                        continue
                    r = h / tot
                    hi_side, lo_side = ("long", "short") if v == 1 else ("short", "long")
                    if r >= 0.8:
                        sides[hi_side].append((c, v))
                    elif r <= 0.2:
                        sides[lo_side].append((c, v))
            for row in range(99 + lo, min(104 + lo, n)):
                hit = {sd: any((x[row, c] == v).all() for c, v in rs) for sd, rs in sides.items()}
                if hit["long"] or hit["short"]:
                    want[(t, f, ts[row])] = "short" if hit["short"] else "long"
            f += 1
    assert want
    got = {(r.ticker, r.fold, pd.Timestamp(r.ts)): r.side for r in mining.fold_signals(spark, small_dir).collect()}
    assert got == {(t, f, pd.Timestamp(d)): s for (t, f, d), s in want.items()}


def _ledger(g: pd.DataFrame):
    side, entry, ets, out = None, None, None, []
    for ts, p, s in zip(g["ts"], g["close"], g["score"]):
        if side is None:
            if s <= 2:
                side, entry, ets = "long", p, ts
            elif s >= 5:
                side, entry, ets = "short", p, ts
            continue
        if entry == 0 or p == 0:
            move = None
        elif side == "long":
            move = (p / entry - 1) * 100 if p >= entry else -(entry / p - 1) * 100
        else:
            move = (entry / p - 1) * 100 if p <= entry else -(p / entry - 1) * 100
        reason = None
        if move is not None and move <= -10:
            reason = "stop"
        elif move is not None and move >= 7:
            reason = "target"
        elif (side == "long" and s >= 5) or (side == "short" and s <= 2):
            reason = "signal"
        if reason:
            out.append((ets, ts, side, reason, move))
            side = None
    return out


def test_trade_ledger_equals_plain_loop(spark, odd_dir):
    bars = _six_flags(_clean(odd_dir))
    bars["score"] = bars[[f"isUp_{c}" for c in feats.SIX_UP_FIELDS]].sum(axis=1)
    want = []
    for t, g in bars.groupby("ticker"):
        want += [(t, str(pd.Timestamp(a).date()), str(pd.Timestamp(b).date()), s, r, None if m is None else round(m, 6))
                 for a, b, s, r, m in _ledger(g)]
    got = [(r.ticker, str(r.entry_ts), str(r.exit_ts), r.side, r.reason,
            None if r.profit is None else round(r.profit, 6)) for r in trading.trade_ledger(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_ledger_summary_equals_plain_totals(spark, odd_dir):
    bars = _six_flags(_clean(odd_dir))
    bars["score"] = bars[[f"isUp_{c}" for c in feats.SIX_UP_FIELDS]].sum(axis=1)
    want = {}
    for t, g in bars.groupby("ticker"):
        trades = _ledger(g)
        if not trades:
            continue
        profits = [m for *_, m in trades if m is not None]
        losses = [m for m in profits if m < 0]
        want[t] = (round(sum(profits), 6) if profits else None, len(trades), sum(m >= 0 for m in profits), len(losses),
                   round(max(profits), 6) if profits else None, round(min(losses), 6) if losses else None)
    assert want
    r6 = lambda v: None if v is None else round(v, 6)
    got = {r.ticker: (r6(r.total_profit), r.closed, r.good, r.bad, r6(r.max_profit), r6(r.max_loss))
           for r in trading.ledger_summary(spark, odd_dir).collect()}
    assert got == want


def _ewm(x, a, min_count=1):
    out, y, seen = [], None, 0
    for v in x:
        if v is not None and not np.isnan(v):
            y = v if seen == 0 else (1 - a) * y + a * v
            seen += 1
        out.append(y if seen >= min_count else None)
    return out


def test_ppo_and_tsi_equal_plain_recurrences(spark, small_dir):
    bars = _clean(small_dir)
    ppo = {(r.ticker, str(r.ts)): r.ppo_26_12_9_close for r in series.ppo(spark, small_dir).collect()}
    tsi = {(r.ticker, str(r.ts)): r.tsi_26_12_9_close for r in series.tsi(spark, small_dir).collect()}
    for t, g in bars.groupby("ticker"):
        c = g.sort_values("ts")["close"].astype(float).tolist()
        e12, e26 = _ewm(c, 2 / 13, 12), _ewm(c, 2 / 27, 26)
        d = [None] + [c[i] - c[i - 1] for i in range(1, len(c))]
        num = _ewm([np.nan if v is None else v for v in _ewm([np.nan if v is None else v for v in d], 2 / 27, 26)], 2 / 13, 12)
        ad = [None if v is None else abs(v) for v in d]
        den = _ewm([np.nan if v is None else v for v in _ewm([np.nan if v is None else v for v in ad], 2 / 27, 26)], 2 / 13, 12)
        for i, ts in enumerate(g.sort_values("ts")["ts"]):
            k = (t, str(pd.Timestamp(ts).date()))
            w = None if e26[i] in (None, 0) else 100 * (e12[i] - e26[i]) / e26[i]
            assert (ppo[k] is None) == (w is None)
            if w is not None:
                assert ppo[k] == pytest.approx(w, rel=1e-9, abs=1e-9)
            w2 = None if den[i] in (None, 0) else 100 * num[i] / den[i]
            assert (tsi[k] is None) == (w2 is None)
            if w2 is not None:
                assert tsi[k] == pytest.approx(w2, rel=1e-9, abs=1e-9)


def test_upsert_and_rerun_equal_clean_bars(spark, odd_dir):
    want = _clean(odd_dir)
    for _ in range(2):
        got = landing.upsert_bars(spark, odd_dir).toPandas().sort_values(["ticker", "ts"]).reset_index(drop=True)
        assert len(got) == len(want)
        assert (got["file_id"].to_numpy() == want["file_id"].to_numpy()).all()
        assert np.allclose(got["close"].to_numpy(), want["close"].to_numpy())


def test_feature_table_rerun_keeps_one_row_per_key(spark, odd_dir):
    a = landing.feature_table_append(spark, odd_dir).count()
    b = landing.feature_table_append(spark, odd_dir)
    assert b.count() == a == b.select("ticker", "ts").distinct().count()


def test_snapshots_round_trip(spark, small_dir):
    got = {r.ticker: (r.n_rows, str(r.first_ts), str(r.last_ts)) for r in landing.write_bar_snapshots(spark, small_dir).collect()}
    bars = _clean(small_dir)
    want = {t: (len(g), str(g["ts"].min().date()), str(g["ts"].max().date())) for t, g in bars.groupby("ticker")}
    assert got == want
