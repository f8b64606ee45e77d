"""Reference SQL (DuckDB dialect) for the trading jobs."""

from tickwise.plans.series_sql import BARS_CTE, FLAGS_CTE

_SCORED = "WITH " + BARS_CTE + FLAGS_CTE + """,
p AS (SELECT fs.*, (fs.close / nullif(lag(fs.close) OVER w, 0) - 1) * 100 AS pct
      FROM fs WINDOW w AS (PARTITION BY ticker ORDER BY ts)),
n AS (SELECT *, lead(pct) OVER (PARTITION BY ticker ORDER BY ts) AS profit FROM p)"""

_SIX_STATS = """count({x}) AS {p}n, sum({x}) AS {p}sum, min({x}) AS {p}min, max({x}) AS {p}max,
       avg({x}) AS {p}mean, quantile_cont({x}, 0.5) AS {p}median"""

SCORE_BUCKET_STATS_SQL = _SCORED + """
SELECT ticker, rules_binary_features_sum AS score, """ + _SIX_STATS.format(x="profit", p="") + ", " + \
    _SIX_STATS.format(x="CASE WHEN profit > 0 THEN profit END", p="win_") + ", " + \
    _SIX_STATS.format(x="CASE WHEN profit < 0 THEN profit END", p="loss_") + """,
       100.0 * count(CASE WHEN profit > 0 THEN 1 END) / count(*) AS good_pct,
       100.0 * count(CASE WHEN profit < 0 THEN 1 END) / count(*) AS bad_pct
FROM n WHERE profit IS NOT NULL GROUP BY ticker, rules_binary_features_sum"""

MA_SCREEN_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, CASE WHEN idx >= 199 THEN avg(adjclose) OVER (PARTITION BY ticker ORDER BY ts
       ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS m,
       row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS rk FROM s)
SELECT ticker, count(*) FILTER (WHERE adjclose < m) AS below_all, count(*) FILTER (WHERE adjclose > m) AS above_all,
       count(*) FILTER (WHERE rk <= 20 AND adjclose < m) AS below_last20,
       count(*) FILTER (WHERE rk <= 20 AND adjclose > m) AS above_last20
FROM r GROUP BY ticker"""

CROSSOVER_SIGNALS_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, CASE WHEN idx >= 14 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts
                  ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) END AS fast,
                CASE WHEN idx >= 39 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts
                  ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) END AS slow FROM s),
l AS (SELECT *, lag(fast) OVER (PARTITION BY ticker ORDER BY ts) AS pf, lag(slow) OVER (PARTITION BY ticker ORDER BY ts) AS ps FROM r)
SELECT ticker, ts, CASE WHEN fast > slow AND pf <= ps THEN 1 WHEN fast < slow AND pf >= ps THEN -1 ELSE 0 END AS signal
FROM l"""

THRESHOLD_TRADES_SQL = _SCORED + """,
g AS (SELECT *, coalesce(sum(CASE WHEN rules_binary_features_sum >= 5 THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM fs),
e AS (SELECT ticker, seg, arg_min(ts, ts) AS entry_ts, arg_min(close, ts) AS entry_price
      FROM g WHERE rules_binary_features_sum <= 1 GROUP BY ticker, seg),
x AS (SELECT ticker, seg, ts AS exit_ts, close AS exit_price FROM g WHERE rules_binary_features_sum >= 5)
SELECT e.ticker, entry_ts, exit_ts, entry_price, exit_price, (exit_price / nullif(entry_price, 0) - 1) * 100 AS profit
FROM e JOIN x USING (ticker, seg)"""

TRADE_EXCURSIONS_SQL = "WITH " + BARS_CTE + FLAGS_CTE + """,
j AS (SELECT b.*, fs.rules_binary_features_sum AS score FROM bars b JOIN fs USING (ticker, ts)),
r AS (SELECT *, count(*) OVER w AS k, max(high) OVER w AS hh, min(low) OVER w AS ll,
             lead(adjclose, 4) OVER (PARTITION BY ticker ORDER BY ts) AS a5
      FROM j WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
o AS (SELECT ticker, ts, (hh / nullif(adjclose, 0) - 1) * 100 AS best, (ll / nullif(adjclose, 0) - 1) * 100 AS worst,
             (a5 / nullif(adjclose, 0) - 1) * 100 AS close_return FROM r WHERE score >= 5 AND k = 5)
SELECT *, CAST(CASE WHEN worst <= -3 THEN -3 WHEN best >= 3 THEN 3 ELSE 0 END AS INTEGER) AS trade_pl FROM o"""

OUTCOME_SUMMARY_SQL = "WITH t AS (" + TRADE_EXCURSIONS_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + """))
SELECT ticker, CAST(sum(trade_pl) AS BIGINT) AS profit, sum(best) AS best_sum, sum(worst) AS worst_sum,
       count(*) FILTER (WHERE trade_pl > 0) AS good, count(*) FILTER (WHERE trade_pl < 0) AS bad, count(*) AS total,
       count(*) FILTER (WHERE worst < 0 AND best >= 3 * -worst) AS good_ratio
FROM t GROUP BY ticker"""

BEST_WORST_SCORE_SQL = "WITH b AS (" + SCORE_BUCKET_STATS_SQL + """)
SELECT ticker,
       CAST(arg_max(score, (mean, -score)) AS INTEGER) AS best_score, max(mean) AS best_mean,
       CAST(arg_min(score, (mean, score)) AS INTEGER) AS worst_score, min(mean) AS worst_mean
FROM b WHERE mean IS NOT NULL GROUP BY ticker"""

BAND_SIGNALS_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, CASE WHEN idx >= 19 THEN avg(close) OVER w END AS m,
             CASE WHEN idx >= 19 THEN stddev_pop(close) OVER w END AS sd
      FROM s WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
g AS (SELECT ticker, ts, CAST(CASE WHEN close < m - 2 * sd THEN 1 WHEN close > m + 2 * sd THEN -1 ELSE 0 END AS INTEGER)
             AS signal FROM r)
SELECT ticker, ts, signal,
       CAST(CASE WHEN last_value(CASE WHEN signal <> 0 THEN signal END IGNORE NULLS) OVER (
            PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1 THEN 1 ELSE 0 END
            AS INTEGER) AS position
FROM g"""

SCORE_DIRECTION_SQL = "WITH " + BARS_CTE + FLAGS_CTE + ", bw AS (" + BEST_WORST_SCORE_SQL + """)
SELECT fs.ticker, fs.ts, CAST(fs.rules_binary_features_sum AS INTEGER) AS score,
       CAST(CASE WHEN fs.rules_binary_features_sum = bw.best_score THEN 2
                 WHEN fs.rules_binary_features_sum = bw.worst_score THEN 1 ELSE 0 END AS INTEGER) AS direction
FROM fs LEFT JOIN bw ON fs.ticker = bw.ticker"""

TARGET_CORRELATION_SQL = "WITH " + BARS_CTE + FLAGS_CTE + """,
c AS (""" + " UNION ALL ".join(
    f"SELECT ticker, '{f}' AS flag, CASE WHEN count(*) < 2 OR var_samp({f}) = 0 OR var_samp(close) = 0 THEN NULL "
    f"ELSE corr({f}, close) END AS corr FROM fs GROUP BY ticker"
    for f in ("isUp_open", "isUp_high", "isUp_low", "isUp_close", "isUp_adjclose", "isUp_volume")) + """)
SELECT ticker, flag, corr, CASE WHEN corr >= 0.1 THEN 'up' ELSE 'down' END AS direction
FROM c WHERE corr >= 0.1 OR corr <= -0.1"""
