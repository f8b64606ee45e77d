"""Reference SQL (DuckDB dialect) for the single-window rule-mining jobs.

The mined rows are each ticker's bars with the six up-flags and the next bar's
``isUp_close`` as label; every rule of one or two flags is counted by its own
``GROUP BY`` here, and its id is the MD5 of its tuple text and direction.
"""

from itertools import combinations

from tickwise.plans.series_sql import BARS_CTE, FLAGS_CTE

# The six up-flags in candidate order.
SIX = ("isUp_open", "isUp_high", "isUp_low", "isUp_close", "isUp_adjclose", "isUp_volume")
_COMBOS = [c for k in (1, 2) for c in combinations(SIX, k)]


def _count(order: int, combo: tuple[str, ...], direction: str) -> str:
    v = 1 if direction == "UP" else 0
    text = str(combo) + direction.lower()
    cond = " AND ".join(f"{f} = {v}" for f in combo)
    return (f"SELECT ticker, md5('{text.replace(chr(39), chr(39) * 2)}') AS rule_id, '{direction}' AS direction, "
            f"{order} AS cand_order, count(*) AS total_comb, "
            f"sum(CASE WHEN y = {v} THEN 1 ELSE 0 END) AS predicted_true FROM r WHERE {cond} GROUP BY ticker")


_MINED = "WITH " + BARS_CTE + FLAGS_CTE + """,
l AS (SELECT *, lead(isUp_close) OVER (PARTITION BY ticker ORDER BY ts) AS y FROM fs),
r AS (SELECT * FROM l WHERE y IS NOT NULL),
t AS (SELECT ticker, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS t_up, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS t_down
      FROM r GROUP BY ticker),
c AS (""" + " UNION ALL ".join(_count(i, c, d) for i, c in enumerate(_COMBOS) for d in ("UP", "DOWN")) + """),
m AS (SELECT c.ticker, rule_id, direction, cand_order, CAST(total_comb AS BIGINT) AS total_comb,
             CAST(predicted_true AS BIGINT) AS predicted_true, predicted_true / total_comb AS predicted_true_pct,
             CAST(CASE WHEN direction = 'UP' THEN t_up ELSE t_down END AS BIGINT) AS total
      FROM c JOIN t ON c.ticker = t.ticker
      WHERE predicted_true > 0 AND predicted_true / total_comb >= 0.7 AND predicted_true / total_comb <= 1)"""

MINE_RULES_SQL = _MINED + """
SELECT ticker, rule_id, direction, total_comb, predicted_true, predicted_true_pct, total FROM m"""

BEST_RULES_SQL = _MINED + """
SELECT ticker, direction, rule_id, predicted_true_pct, predicted_true FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, direction ORDER BY predicted_true_pct DESC, cand_order) AS rn
  FROM m WHERE predicted_true >= 2) WHERE rn = 1"""


def _matches(combo: tuple[str, ...], direction: str) -> str:
    v = 1 if direction == "UP" else 0
    text = str(combo) + direction.lower()
    cond = " AND ".join(f"{f} = {v}" for f in combo)
    return f"SELECT ticker, ts, md5('{text.replace(chr(39), chr(39) * 2)}') AS rule_id FROM r WHERE {cond}"


RULE_MATCH_DATES_SQL = _MINED + """,
hits AS (""" + " UNION ALL ".join(_matches(c, d) for c in _COMBOS for d in ("UP", "DOWN")) + """)
SELECT m.ticker, m.rule_id, list(hits.ts ORDER BY hits.ts) AS predicted_trade_dates
FROM m JOIN hits ON m.ticker = hits.ticker AND m.rule_id = hits.rule_id
GROUP BY m.ticker, m.rule_id"""


BEST_RULE_BARS_SQL = _MINED + """,
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, direction ORDER BY predicted_true_pct DESC, cand_order) AS rn
  FROM m WHERE predicted_true >= 2) WHERE rn = 1),
hits AS (""" + " UNION ALL ".join(_matches(c, d) for c in _COMBOS for d in ("UP", "DOWN")) + """)
SELECT best.ticker, best.direction, hits.ts, bars.close
FROM best JOIN hits ON best.ticker = hits.ticker AND best.rule_id = hits.rule_id
JOIN bars ON bars.ticker = hits.ticker AND bars.ts = hits.ts"""

# ---------------------------------------------------------------- walk-forward

_FOLD_COMBOS = [c for k in (1, 2, 3) for c in combinations(SIX, k)]


def _fold_count(combo: tuple[str, ...], direction: str) -> str:
    v = 1 if direction == "UP" else 0
    text = str(combo) + direction.lower()
    cond = " AND ".join(f"{f} = {v}" for f in combo)
    return (f"SELECT ticker, fold, md5('{text.replace(chr(39), chr(39) * 2)}') AS rule_id, '{direction}' AS direction, "
            f"count(*) AS total_rules, sum(CASE WHEN y = {v} THEN 1 ELSE 0 END) AS predicted_true "
            f"FROM tr WHERE {cond} GROUP BY ticker, fold")


def _requirement(combo: tuple[str, ...], direction: str) -> str:
    v = 1 if direction == "UP" else 0
    text = str(combo) + direction.lower()
    reqs = ", ".join(str(v) if f in combo else "NULL" for f in SIX)
    return f"(md5('{text.replace(chr(39), chr(39) * 2)}'), {reqs})"


_FOLDS = "WITH " + BARS_CTE + FLAGS_CTE + """,
q AS (SELECT fs.*, row_number() OVER w - 1 AS idx, lead(isUp_close) OVER w AS y,
             (close / nullif(lag(close) OVER w, 0) - 1) * 100 AS pct
      FROM fs WINDOW w AS (PARTITION BY ticker ORDER BY ts)),
q2 AS (SELECT *, lead(pct) OVER w AS next_pct, lead(1) OVER w AS has_next
       FROM q WINDOW w AS (PARTITION BY ticker ORDER BY ts)),
folds AS (SELECT ticker, CAST((idx - 100) / 5 AS INTEGER) AS fold, idx AS i FROM q WHERE idx >= 100 AND (idx - 100) % 5 = 0),
tr AS (SELECT folds.fold, q.* FROM folds JOIN q ON q.ticker = folds.ticker AND q.idx >= folds.i - 100 AND q.idx < folds.i - 1),
c AS (""" + " UNION ALL ".join(_fold_count(c, d) for c in _FOLD_COMBOS for d in ("UP", "DOWN")) + """),
t AS (SELECT ticker, fold, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS t_up, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS t_down
      FROM tr GROUP BY ticker, fold),
mined AS (SELECT c.ticker, c.fold, rule_id, direction, CAST(total_rules AS BIGINT) AS total_rules,
                 CAST(predicted_true AS BIGINT) AS predicted_true, predicted_true / total_rules AS predicted_true_pct,
                 CAST(CASE WHEN direction = 'UP' THEN t_up ELSE t_down END AS BIGINT) AS total
          FROM c JOIN t ON c.ticker = t.ticker AND c.fold = t.fold WHERE predicted_true > 0),
sel AS (SELECT ticker, fold, rule_id,
               CASE WHEN (direction = 'UP' AND predicted_true_pct >= 0.8) OR (direction = 'DOWN' AND predicted_true_pct <= 0.2)
                    THEN 'long'
                    WHEN (direction = 'UP' AND predicted_true_pct <= 0.2) OR (direction = 'DOWN' AND predicted_true_pct >= 0.8)
                    THEN 'short' END AS side
        FROM mined WHERE predicted_true >= 1),
req(rule_id, """ + ", ".join(f"r_{f}" for f in SIX) + """) AS (VALUES """ + ", ".join(
    _requirement(c, d) for c in _FOLD_COMBOS for d in ("UP", "DOWN")) + """),
sr AS (SELECT folds.fold, q2.* FROM folds JOIN q2 ON q2.ticker = folds.ticker AND q2.idx >= folds.i - 1 AND q2.idx < folds.i + 4),
hits AS (SELECT sr.ticker, sr.fold, sr.ts, sel.side FROM sr
         JOIN sel ON sel.ticker = sr.ticker AND sel.fold = sr.fold AND sel.side IS NOT NULL
         JOIN req ON req.rule_id = sel.rule_id
         WHERE """ + " AND ".join(f"(r_{f} IS NULL OR {f} = r_{f})" for f in SIX) + """),
signals AS (SELECT ticker, fold, ts, CASE WHEN bool_or(side = 'short') THEN 'short' ELSE 'long' END AS side
            FROM hits GROUP BY ticker, fold, ts),
profit AS (SELECT s.ticker, s.fold, s.side, count(*) AS trades,
                  count(*) FILTER (WHERE CASE WHEN s.side = 'short' THEN -q2.next_pct ELSE q2.next_pct END > 0) AS good,
                  sum(CASE WHEN s.side = 'short' THEN -q2.next_pct ELSE q2.next_pct END) AS profit
           FROM signals s JOIN q2 ON q2.ticker = s.ticker AND q2.ts = s.ts WHERE q2.has_next = 1
           GROUP BY s.ticker, s.fold, s.side)"""

MINE_RULES_BY_FOLD_SQL = _FOLDS + """
SELECT m.ticker, m.fold, m.rule_id, m.direction, m.total_rules, m.predicted_true, m.predicted_true_pct, m.total,
       a.ts AS start_date, b.ts AS end_date
FROM mined m JOIN folds f ON f.ticker = m.ticker AND f.fold = m.fold
JOIN q a ON a.ticker = m.ticker AND a.idx = f.i - 100
JOIN q b ON b.ticker = m.ticker AND b.idx = f.i - 1"""

SELECT_RULES_SQL = _FOLDS + """
SELECT ticker, fold, rule_id, side FROM sel WHERE side IS NOT NULL"""

FOLD_SIGNALS_SQL = _FOLDS + """
SELECT ticker, fold, ts, side FROM signals"""

FOLD_PROFIT_SQL = _FOLDS + """
SELECT ticker, fold, side, CAST(trades AS BIGINT) AS trades, CAST(good AS BIGINT) AS good, profit FROM profit"""

WALK_FORWARD_PROFIT_SQL = _FOLDS + """,
per_fold AS (SELECT ticker, fold, sum(trades) AS trades, sum(profit) AS profit FROM profit GROUP BY ticker, fold)
SELECT f.ticker, count(*) AS folds, CAST(coalesce(sum(p.trades), 0) AS BIGINT) AS trades,
       coalesce(sum(p.profit), 0.0) AS total_profit
FROM folds f LEFT JOIN per_fold p ON p.ticker = f.ticker AND p.fold = f.fold
GROUP BY f.ticker"""
