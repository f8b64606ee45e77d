"""Reference SQL (DuckDB dialect) for the bar landing and indicator jobs.

Each constant states a job's result over the landed tables registered as
views under their names; the tests run it in DuckDB and compare.  ``BARS_CTE``
is the clean bar table every indicator starts from.
"""

BARS_CTE = """
bars AS (
  SELECT ticker, ts, open, high, low, close, adjclose, volume, file_id FROM (
    SELECT upper(regexp_replace(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g'), '^\\^', '')) AS ticker,
           ts, open, high, low, close, adjclose, CAST(volume AS BIGINT) AS volume, file_id,
           row_number() OVER (PARTITION BY upper(regexp_replace(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g'), '^\\^', '')), ts
                              ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM bar_lines
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  ) WHERE rn = 1
),
s AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS idx,
         lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS prev_close
  FROM bars
)"""

CLEAN_BARS_SQL = "WITH " + BARS_CTE + " SELECT ticker, ts, open, high, low, close, adjclose, volume, file_id FROM bars"

PCT_CHANGE_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, (close / nullif(prev_close, 0) - 1) * 100 AS pctChange_close FROM s"""

IS_UP_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, CASE WHEN (prev_close > 0 AND close > prev_close) OR (prev_close = 0 AND close > 0)
                        THEN 1 ELSE 0 END AS isUp_close FROM s"""

IS_UP_DIFF_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, CASE WHEN close > prev_close THEN 1 ELSE 0 END AS isUp_close FROM s"""


def _mean(col: str, n: int, name: str) -> str:
    return (f"CASE WHEN idx >= {n - 1} THEN avg({col}) OVER (PARTITION BY ticker ORDER BY ts "
            f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END AS {name}")


SMA_SQL = "WITH " + BARS_CTE + " SELECT ticker, ts, " + ", ".join(
    _mean("close", n, f"sma_{n}_close") for n in (2, 3, 5, 10, 20, 50, 100)) + " FROM s"

EMA_SQL = "WITH " + BARS_CTE + " SELECT ticker, ts, " + ", ".join(
    _mean(f, n, f"ema_{n}_{f}") for f in ("close", "high", "low") for n in (2, 3, 5, 10, 20, 50, 100)) + " FROM s"

VOLATILITY_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, CASE WHEN idx >= 9 THEN stddev_samp(adjclose) OVER (PARTITION BY ticker ORDER BY ts
       ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) * sqrt(10) END AS volatility_10_adjclose FROM s"""

PERIOD_HIGH_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, CASE WHEN idx >= 19 THEN CASE WHEN high >= max(high) OVER (PARTITION BY ticker ORDER BY ts
       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) THEN 1 ELSE 0 END END AS is_period20_high_high FROM s"""

PERIOD_LOW_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, CASE WHEN idx >= 19 THEN CASE WHEN low <= min(low) OVER (PARTITION BY ticker ORDER BY ts
       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) THEN 1 ELSE 0 END END AS is_period20_low_low FROM s"""

PERIOD_RANGE_PCT_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, max(high) OVER w6 AS hh, min(low) OVER w6 AS ll,
             lag(close, 4) OVER (PARTITION BY ticker ORDER BY ts) AS base
      FROM s WINDOW w6 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT ticker, ts,
       CASE WHEN idx > 5 AND base <> 0 THEN (hh / base - 1) * 100 END AS pctChange_high_5periods,
       CASE WHEN idx > 5 AND base <> 0 THEN (1 - ll / base) * 100 END AS pctChange_low_5periods
FROM r"""

BREAKOUT_FLAGS_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, max(high) OVER w AS hh, min(low) OVER w AS ll,
             lag(close, 10) OVER (PARTITION BY ticker ORDER BY ts) AS base
      FROM s WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 10 PRECEDING AND CURRENT ROW))
SELECT ticker, ts,
       CASE WHEN idx >= 10 THEN CASE WHEN high = hh AND high >= base * 1.05 THEN 1 ELSE 0 END END
         AS is_5pctChange_isHigh_10periods_back,
       CASE WHEN idx >= 10 THEN CASE WHEN low = ll AND low <= base * 0.95 THEN 1 ELSE 0 END END
         AS is_5pctChange_isLow_10periods_back
FROM r"""

_HL14 = """,
r AS (SELECT *, CASE WHEN idx >= 13 THEN max(high) OVER w END AS hh, CASE WHEN idx >= 13 THEN min(low) OVER w END AS ll
      FROM s WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))"""

STOCH_SQL = "WITH " + BARS_CTE + _HL14 + """
SELECT ticker, ts, 100 * (close - ll) / nullif(hh - ll, 0) AS stoch_14_close FROM r"""

WILLIAMS_SQL = "WITH " + BARS_CTE + _HL14 + """
SELECT ticker, ts, -100 * (hh - close) / nullif(hh - ll, 0) AS williams_14_close FROM r"""

ROC_SQL = "WITH " + BARS_CTE + """
SELECT ticker, ts, (close / nullif(lag(close, 12) OVER (PARTITION BY ticker ORDER BY ts), 0) - 1) * 100 AS roc_12_close
FROM s"""

BOLLINGER_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, CASE WHEN idx >= 19 THEN avg(close) OVER w END AS m,
             CASE WHEN idx >= 19 THEN stddev_pop(close) OVER w END AS sd
      FROM s WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, ts, m + 2 * sd AS bb_upper_20_close, m - 2 * sd AS bb_lower_20_close,
       CASE WHEN sd <> 0 THEN (close - (m - 2 * sd)) / (4 * sd) END AS bbands_20_close
FROM r"""

COMPARE_FLAG_SQL = "WITH " + BARS_CTE + """,
r AS (SELECT *, CASE WHEN idx >= 19 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts
       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m FROM s)
SELECT ticker, ts, CASE WHEN close >= m THEN 1 ELSE 0 END AS isUp2_close_sma_20_close FROM r"""

_SIX = ("open", "high", "low", "close", "adjclose", "volume")
FLAGS_CTE = """,
f AS (SELECT ticker, ts, close, """ + ", ".join(
    f"CASE WHEN {c} > lag({c}) OVER (PARTITION BY ticker ORDER BY ts) THEN 1 ELSE 0 END AS isUp_{c}" for c in _SIX) + """
      FROM bars),
fs AS (SELECT *, """ + " + ".join(f"isUp_{c}" for c in _SIX) + """ AS rules_binary_features_sum FROM f)"""

FLAG_SCORE_SQL = "WITH " + BARS_CTE + FLAGS_CTE + """
SELECT ticker, ts, """ + ", ".join(f"isUp_{c}" for c in _SIX) + ", rules_binary_features_sum FROM fs"

SHIFT_LABEL_SQL = "WITH " + BARS_CTE + """,
u AS (SELECT ticker, ts, CASE WHEN (prev_close > 0 AND close > prev_close) OR (prev_close = 0 AND close > 0)
                              THEN 1 ELSE 0 END AS isUp_close FROM s),
l AS (SELECT *, lead(isUp_close) OVER (PARTITION BY ticker ORDER BY ts) AS predict_isUp_close FROM u)
SELECT ticker, ts, isUp_close, predict_isUp_close FROM l WHERE predict_isUp_close IS NOT NULL"""

BAR_EXTRACT_REPORT_SQL = "WITH " + BARS_CTE + """,
lines AS (SELECT *, upper(regexp_replace(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g'), '^\\^', '')) AS norm FROM bar_lines),
per_file AS (SELECT file_id, min(norm) AS ticker, count(*) AS n_lines,
                    count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS n_gaps,
                    min(ts) AS first_ts, max(ts) AS last_ts
             FROM lines GROUP BY file_id),
repeats AS (SELECT file_id, sum(c - 1) AS n_repeats FROM (
              SELECT file_id, count(*) AS c FROM bar_lines
              GROUP BY ts, open, high, low, close, adjclose, volume, ticker, file_name, landed_at, file_id)
            GROUP BY file_id),
won AS (SELECT file_id, count(*) AS n_won FROM bars GROUP BY file_id)
SELECT p.file_id, p.ticker, CAST(p.n_lines AS BIGINT) AS n_lines, CAST(coalesce(r.n_repeats, 0) AS BIGINT) AS n_repeats,
       CAST(p.n_gaps AS BIGINT) AS n_gaps, CAST(coalesce(w.n_won, 0) AS BIGINT) AS n_won, p.first_ts, p.last_ts
FROM per_file p LEFT JOIN repeats r ON p.file_id = r.file_id LEFT JOIN won w ON p.file_id = w.file_id"""


# Trend features.  A full n-row mean rose from the previous row exactly when
# the value entering the frame exceeds the one leaving it (n rows back), so the
# two mean flags compare closes rather than two floating-point means.
_TW = "PARTITION BY ticker ORDER BY ts"


def _trend_sma(f, n):
    return (f"CASE WHEN idx >= {n - 1} THEN avg({f}) OVER ({_TW} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END "
            f"AS sma_{n}_{f}")


_TREND_PCT = ("open", "high", "low", "close")
_TREND_SMA = [(n, f) for n in (50, 100) for f in ("close", "high", "low")]

FEATURES_TREND_SQL = "WITH " + BARS_CTE + """,
t AS (SELECT ticker, ts, idx, close, """ + ", ".join(
    [f"({f} / nullif(lag({f}) OVER ({_TW}), 0) - 1) * 100 AS pctChange_{f}" for f in _TREND_PCT]
    + [_trend_sma(f, n) for n, f in _TREND_SMA]
    + [f"CASE WHEN {f} > lag({f}) OVER ({_TW}) THEN 1 ELSE 0 END AS up_{f}" for f in _SIX]) + """
      FROM s),
u AS (SELECT *, """ + ", ".join(
    [f"CASE WHEN idx >= {n} AND close > lag(close, {n}) OVER ({_TW}) THEN 1 ELSE 0 END AS up_sma_{n}_close" for n in (50, 100)]
    + [f"CASE WHEN pctChange_close > lag(pctChange_close) OVER ({_TW}) THEN 1 ELSE 0 END AS up_pctChange_close"]) + """ FROM t)
SELECT ticker, ts, """ + ", ".join([f"pctChange_{f}" for f in _TREND_PCT] + [f"sma_{n}_{f}" for n, f in _TREND_SMA]) + """,
       CAST(""" + " + ".join(f"up_{c}" for c in (*_SIX, "sma_50_close", "sma_100_close", "pctChange_close")) + """ AS INTEGER) AS score
FROM u WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in [f"pctChange_{f}" for f in _TREND_PCT] + [f"sma_{n}_{f}" for n, f in _TREND_SMA])
