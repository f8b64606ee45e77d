"""Reference SQL (DuckDB dialect) for the news jobs."""

from tickwise.plans.series_sql import BARS_CTE

CLEAN_NEWS_CTE = """
latest AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY article_id) AS n_fetches
  FROM news_articles
),
cn AS (
  SELECT article_id, upper(trim(stock)) AS stock,
         try_strptime(regexp_replace(p_date, '^\\s*[A-Za-z]{3},\\s*', ''), '%d %b %Y %H:%M:%S GMT') AS published_at,
         title, summary, sentiment_title, sentiment_summary, n_fetches
  FROM latest WHERE rn = 1
)"""

CHECK_DAY_EXPR = """CASE
  WHEN dayofweek(published_at) = 6 THEN CAST(published_at AS DATE) + 2
  WHEN dayofweek(published_at) = 0 THEN CAST(published_at AS DATE) + 1
  WHEN hour(published_at) >= 20 AND dayofweek(published_at) = 5 THEN CAST(published_at AS DATE) + 3
  WHEN hour(published_at) >= 20 THEN CAST(published_at AS DATE) + 1
  ELSE CAST(published_at AS DATE) END"""

NEWS_CHECK_DAY_SQL = "WITH " + CLEAN_NEWS_CTE + """
SELECT article_id, stock, published_at, """ + CHECK_DAY_EXPR + """ AS check_day FROM cn"""

NEWS_DAILY_SUMMARY_SQL = "WITH " + CLEAN_NEWS_CTE + """,
d AS (SELECT *, """ + CHECK_DAY_EXPR + """ AS check_day FROM cn)
SELECT stock || '_' || strftime(check_day, '%Y-%m-%d') AS id, stock, check_day, count(*) AS n_items,
       avg(sentiment_summary) AS sentiment_summary_avg, quantile_cont(sentiment_summary, 0.5) AS sentiment_summary_med,
       avg(sentiment_title) AS sentiment_title_avg, quantile_cont(sentiment_title, 0.5) AS sentiment_title_med
FROM d WHERE check_day IS NOT NULL GROUP BY stock, check_day"""

CLEAN_NEWS_SQL = "WITH " + CLEAN_NEWS_CTE + """
SELECT article_id, stock, published_at, title, summary, sentiment_title, sentiment_summary, n_fetches FROM cn"""

NEWS_RELEVANCE_SQL = "WITH " + CLEAN_NEWS_CTE + """,
names AS (SELECT upper(trim(ticker)) AS t, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS nm FROM instruments),
j AS (SELECT cn.article_id, cn.stock, names.t, names.nm, lower(coalesce(cn.summary, '')) AS txt
      FROM cn LEFT JOIN names ON cn.stock = names.t),
k AS (SELECT article_id, stock, t,
             coalesce(nm IS NOT NULL AND (contains(txt, nm) OR contains(txt, regexp_split_to_array(nm, '\\s+')[1])), false) AS m
      FROM j)
SELECT article_id, stock, bool_or(m) AS matched_name FROM k WHERE t IS NULL OR m GROUP BY article_id, stock"""

NEWS_BAR_SUMMARY_SQL = "WITH " + BARS_CTE + ", ds AS (" + NEWS_DAILY_SUMMARY_SQL + """)
SELECT ds.id, ds.stock, CAST(NULL AS TIMESTAMP) AS news_dt, ds.check_day, b.open, b.close, b.high, b.low, b.volume,
       'UNCHECKED' AS change, ds.sentiment_summary_avg, ds.sentiment_summary_med, ds.sentiment_title_avg,
       ds.sentiment_title_med
FROM ds LEFT JOIN bars b ON b.ticker = ds.stock AND b.ts = ds.check_day"""
