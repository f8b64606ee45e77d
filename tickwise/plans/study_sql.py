"""Reference SQL (DuckDB dialect) for the labelled-table study jobs."""

from tickwise.tables import MEASURES

_M = ", ".join(MEASURES)

LABELED_TABLE_SQL = f"SELECT outcome, {_M} FROM setup_samples"

CLASS_COUNTS_SQL = "SELECT outcome, count(*) AS n FROM setup_samples GROUP BY outcome"

DUPLICATE_COUNT_SQL = """
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicates FROM (
  SELECT count(*) AS c FROM setup_samples GROUP BY ALL_COLUMNS)"""
DUPLICATE_COUNT_SQL = DUPLICATE_COUNT_SQL.replace(
    "ALL_COLUMNS", ", ".join(["sample_id", "outcome", *MEASURES, "unnamed_26"]))

ENCODE_LABEL_SQL = """
SELECT outcome, CAST(dense_rank() OVER (ORDER BY outcome) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT outcome FROM setup_samples)"""

BIT_FEATURES_SQL = """
SELECT sample_id, list_transform(range(10), lambda k: CAST((sample_id >> k) & 1 AS INTEGER)) AS bits
FROM (SELECT DISTINCT sample_id FROM setup_samples)"""

SPLIT_BINARY_CONTINUOUS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, coalesce(bool_and({m} IN (0, 1)), true) AS is_binary, "
    f"count(DISTINCT {m}) AS n_distinct FROM setup_samples" for m in MEASURES)

IQR_OUTLIER_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS column_name, lo AS lower, hi AS upper,
       (SELECT count(*) FROM setup_samples WHERE {m} < lo OR {m} > hi) AS n_outliers
FROM (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.75) AS q3 FROM setup_samples))"""
    for m in MEASURES)

IQR_CLIP_SQL = "WITH q AS (SELECT " + ", ".join(
    f"quantile_cont({m}, 0.25) AS {m}_q1, quantile_cont({m}, 0.75) AS {m}_q3" for m in MEASURES
) + " FROM setup_samples) SELECT outcome, " + ", ".join(
    f"CASE WHEN {m} IS NULL THEN NULL "
    f"WHEN {m} < {m}_q1 - 1.5 * ({m}_q3 - {m}_q1) THEN {m}_q1 - 1.5 * ({m}_q3 - {m}_q1) "
    f"WHEN {m} > {m}_q3 + 1.5 * ({m}_q3 - {m}_q1) THEN {m}_q3 + 1.5 * ({m}_q3 - {m}_q1) ELSE {m} END AS {m}"
    for m in MEASURES) + " FROM setup_samples, q"

STANDARD_SCALE_SQL = "WITH st AS (SELECT " + ", ".join(
    f"avg({m}) AS {m}_m, stddev_pop({m}) AS {m}_s" for m in MEASURES
) + " FROM setup_samples) SELECT outcome, " + ", ".join(
    f"CASE WHEN {m} IS NULL THEN NULL WHEN {m}_s = 0 THEN 0.0 ELSE ({m} - {m}_m) / {m}_s END AS {m}"
    for m in MEASURES) + " FROM setup_samples, st"

CLASS_BOX_STATS_SQL = """
WITH long AS (UNPIVOT (SELECT outcome, """ + _M + """ FROM setup_samples) ON """ + _M + """ INTO NAME column_name VALUE value),
q AS (SELECT column_name, outcome, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL)
SELECT q.column_name, q.outcome, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_lo,
       max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_out
FROM long JOIN q USING (column_name, outcome) GROUP BY q.column_name, q.outcome, q1, median, q3"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) < 2 OR var_samp({a}) = 0 OR var_samp({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS corr
FROM setup_samples WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in MEASURES for b in MEASURES)

PROFILE_TABLE_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS column_name, 'double' AS dtype, count({m}) AS n, count(*) - count({m}) AS nulls,
       avg({m}) AS mean, stddev_samp({m}) AS std, min({m}) AS min, quantile_cont({m}, 0.25) AS q1,
       quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3, max({m}) AS max,
       CAST(NULL AS BIGINT) AS n_distinct, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS top_freq
FROM setup_samples""" for m in MEASURES) + """
UNION ALL
SELECT 'outcome', 'string', count(outcome), count(*) - count(outcome),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       (SELECT count(DISTINCT outcome) FROM setup_samples),
       (SELECT outcome FROM setup_samples WHERE outcome IS NOT NULL GROUP BY outcome ORDER BY count(*) DESC, outcome LIMIT 1),
       (SELECT count(*) FROM setup_samples WHERE outcome IS NOT NULL GROUP BY outcome ORDER BY count(*) DESC, outcome LIMIT 1)
FROM setup_samples"""

CLASS_HISTOGRAM_SQL = f"""
WITH long AS (UNPIVOT (SELECT outcome, {_M} FROM setup_samples) ON {_M} INTO NAME column_name VALUE value),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM long GROUP BY column_name),
b AS (SELECT long.column_name, outcome, r.lo, r.hi,
             CASE WHEN r.hi = r.lo THEN 1 ELSE least(20, CAST(floor((value - r.lo) / (r.hi - r.lo) * 20) AS INTEGER) + 1) END AS bin
      FROM long JOIN r ON long.column_name = r.column_name)
SELECT column_name, outcome, bin, lo + (bin - 1) * ((hi - lo) / 20) AS lo, lo + bin * ((hi - lo) / 20) AS hi,
       count(*) AS n
FROM b GROUP BY column_name, outcome, bin, b.lo, b.hi"""
