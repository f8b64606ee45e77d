"""Reference SQL (DuckDB dialect) for typing the landed company JSON."""
EARNINGS_CALENDAR_SQL = """
WITH j AS (SELECT fetch_id, upper(trim(symbol)) AS symbol, payload FROM company_json
           WHERE kind = 'calendar' AND json_valid(payload)),
d AS (SELECT fetch_id, symbol, payload,
             unnest(CAST(json_extract(payload, '$."Earnings Date"') AS BIGINT[])) AS e FROM j)
SELECT DISTINCT fetch_id, symbol, make_timestamp(e * 1000000) AS earnings_date,
       CAST(json_extract_string(payload, '$."Earnings Average"') AS DOUBLE) AS earnings_avg,
       CAST(json_extract_string(payload, '$."Earnings Low"') AS DOUBLE) AS earnings_low,
       CAST(json_extract_string(payload, '$."Earnings High"') AS DOUBLE) AS earnings_high,
       CAST(json_extract_string(payload, '$."Revenue Average"') AS BIGINT) AS revenue_avg,
       CAST(json_extract_string(payload, '$."Revenue Low"') AS BIGINT) AS revenue_low,
       CAST(json_extract_string(payload, '$."Revenue High"') AS BIGINT) AS revenue_high
FROM d WHERE e IS NOT NULL"""

ANALYST_RATINGS_SQL = """
WITH j AS (SELECT fetch_id, upper(trim(symbol)) AS symbol, payload FROM company_json
           WHERE kind = 'recommendations' AND json_valid(payload)),
e AS (SELECT fetch_id, symbol, unnest(CAST(payload AS JSON[])) AS r FROM j),
t AS (SELECT fetch_id, symbol, make_timestamp(CAST(json_extract_string(r, '$.Date') AS BIGINT) * 1000) AS rated_at,
             json_extract_string(r, '$.Firm') AS firm, json_extract_string(r, '$."To Grade"') AS to_grade,
             nullif(json_extract_string(r, '$."From Grade"'), '') AS from_grade,
             json_extract_string(r, '$.Action') AS action FROM e)
SELECT symbol, rated_at, firm, to_grade, from_grade, action, count(DISTINCT fetch_id) AS n_fetches
FROM t GROUP BY symbol, rated_at, firm, to_grade, from_grade, action"""
