"""Check SQL (DuckDB dialect) for the scoring jobs."""

_BASELINE = """
baseline AS (
  SELECT s.msno, CASE WHEN l.lo = 0 THEN 0.05 WHEN l.lo = 1 THEN 0.95 ELSE 0.1 END AS is_churn
  FROM churn_score s LEFT JOIN (SELECT msno, MIN(is_churn) AS lo FROM churn_train GROUP BY msno) l USING (msno)
)"""

CARRY_FORWARD_BASELINE_SQL = f"WITH {_BASELINE} SELECT msno, is_churn FROM baseline"

WRITE_PREDICTIONS_SQL = CARRY_FORWARD_BASELINE_SQL

_COHORTS = """
hist_train AS (
  SELECT DISTINCT msno FROM payments
  WHERE TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE <= DATE '2017-01-31'),
prof AS (SELECT DISTINCT msno FROM members),
train_c AS (
  SELECT msno, CASE WHEN msno IN (SELECT msno FROM hist_train) THEN 'history'
                    WHEN msno IN (SELECT msno FROM prof) THEN 'profile_only' ELSE 'unknown' END AS cohort
  FROM (SELECT DISTINCT msno FROM churn_train)),
score_c AS (
  SELECT msno, CASE WHEN msno IN (SELECT msno FROM payments) THEN 'history'
                    WHEN msno IN (SELECT msno FROM prof) THEN 'profile_only' ELSE 'unknown' END AS cohort
  FROM churn_score)"""

SCORE_BY_COHORT_SQL = f"""
WITH {_COHORTS},
shares AS (
  SELECT c.cohort, AVG(t.is_churn) AS share FROM churn_train t JOIN train_c c USING (msno)
  WHERE c.cohort <> 'unknown' GROUP BY c.cohort)
SELECT s.msno, s.cohort, CASE WHEN s.cohort = 'unknown' THEN 0.5 ELSE COALESCE(sh.share, 0.5) END AS score
FROM score_c s LEFT JOIN shares sh USING (cohort)
"""

SCORE_SUMMARY_SQL = f"""
WITH {_BASELINE}, {_COHORTS}
SELECT c.cohort, AVG(b.is_churn) AS mean_score, MAX(b.is_churn) AS max_score, MIN(b.is_churn) AS min_score,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE b.is_churn > 0.5) AS above_half
FROM baseline b JOIN score_c c USING (msno) GROUP BY c.cohort
"""

LOG_LOSS_SQL = f"""
WITH {_BASELINE},
r AS (SELECT t.is_churn AS y, LEAST(GREATEST(b.is_churn, 1e-15), 1 - 1e-15) AS p
      FROM churn_train t JOIN baseline b USING (msno))
SELECT AVG(-(y * LN(p) + (1 - y) * LN(1 - p))) AS log_loss, COUNT(*) AS rows FROM r
"""
