"""Reference SQL (DuckDB dialect) for the slicing, splitting and alignment jobs."""

from tickwise.plans.series_sql import BARS_CTE, FLAGS_CTE

FILTER_BARS_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, open, high, low, close, adjclose, volume FROM bars
WHERE ticker IN ('QXM', 'NQZ') AND ts >= DATE '2015-01-01' AND ts < DATE '2020-01-01'"""

SLICE_SERIES_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, open, high, low, close, adjclose, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS rk FROM bars) WHERE rk <= 3000"""

PAD_FUTURE_ROWS_SQL = "WITH " + BARS_CTE + """,
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS rk FROM bars) WHERE rk = 1)
SELECT ticker, ts, open, high, low, close, adjclose, volume, false AS padded FROM bars
UNION ALL
SELECT ticker, CAST(ts + k * INTERVAL 1 DAY AS DATE), open, high, low, close, adjclose, volume, true
FROM last, range(1, 11) AS t(k)"""

TIME_SPLIT_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, CASE WHEN idx + 1 > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM s)"""

SIGNED_RETURN_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts,
  CASE WHEN prev_close <> 0 AND close <> 0 THEN
    CASE WHEN close >= prev_close THEN (close / prev_close - 1) * 100 ELSE -(prev_close / close - 1) * 100 END END
    AS long_return,
  CASE WHEN prev_close <> 0 AND close <> 0 THEN
    CASE WHEN close <= prev_close THEN (prev_close / close - 1) * 100 ELSE -(close / prev_close - 1) * 100 END END
    AS short_return
FROM s WHERE idx >= 1"""

ALIGN_SERIES_SQL = "WITH " + BARS_CTE + FLAGS_CTE + """,
u AS (SELECT ticker, ts, lead(CASE WHEN (prev_close > 0 AND close > prev_close) OR (prev_close = 0 AND close > 0)
                              THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY ts) AS predict_isUp_close FROM s)
SELECT fs.ticker, fs.ts, fs.rules_binary_features_sum, fs.close, u.predict_isUp_close
FROM fs JOIN u USING (ticker, ts)"""

WALK_FORWARD_FOLDS_SQL = "WITH " + BARS_CTE + """,
p AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM s),
f AS (SELECT ticker, CAST(idx / 5 AS INTEGER) AS fold, idx, n FROM p WHERE idx % 5 = 0 AND idx + 100 < n)
SELECT f.ticker, f.fold, a.ts AS train_start, b.ts AS train_end, c.ts AS test_start, d.ts AS test_end
FROM f
JOIN p a ON a.ticker = f.ticker AND a.idx = f.idx
JOIN p b ON b.ticker = f.ticker AND b.idx = f.idx + 99
JOIN p c ON c.ticker = f.ticker AND c.idx = f.idx + 100
JOIN p d ON d.ticker = f.ticker AND d.idx = least(f.idx + 104, f.n - 1)"""
