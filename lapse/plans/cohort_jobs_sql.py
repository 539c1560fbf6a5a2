"""Check SQL (DuckDB dialect) for the user-list jobs."""

_COHORTS = """
WITH hist_train AS (
  SELECT DISTINCT msno FROM payments
  WHERE TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE <= DATE '2017-01-31'
),
hist_any AS (SELECT DISTINCT msno FROM payments),
prof AS (SELECT DISTINCT msno FROM members),
train AS (
  SELECT 'train' AS spine, s.msno,
         CASE WHEN s.msno IN (SELECT msno FROM hist_train) THEN 'history'
              WHEN s.msno IN (SELECT msno FROM prof) THEN 'profile_only' ELSE 'unknown' END AS cohort
  FROM (SELECT DISTINCT msno FROM churn_train) s
),
score AS (
  SELECT 'score' AS spine, s.msno,
         CASE WHEN s.msno IN (SELECT msno FROM hist_any) THEN 'history'
              WHEN s.msno IN (SELECT msno FROM prof) THEN 'profile_only' ELSE 'unknown' END AS cohort
  FROM (SELECT DISTINCT msno FROM churn_score) s
)"""

ASSIGN_COHORTS_SQL = _COHORTS + "\nSELECT * FROM train UNION ALL SELECT * FROM score"

KEEP_LISTED_USERS_SQL = "SELECT * FROM payments WHERE msno IN (SELECT msno FROM churn_score)"

DROP_LISTED_USERS_SQL = """
SELECT * FROM churn_train WHERE msno NOT IN (
  SELECT msno FROM payments
  WHERE TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE <= DATE '2017-01-31')
"""

COHORT_CHURN_RATES_SQL = _COHORTS + """
SELECT t.cohort, CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE c.churned) AS BIGINT) AS churners,
       COUNT(*) FILTER (WHERE c.churned) / COUNT(*)::DOUBLE AS churn_share
FROM train t JOIN (SELECT msno, bool_or(is_churn = 1) AS churned FROM churn_train GROUP BY msno) c
  ON c.msno = t.msno
GROUP BY t.cohort
"""

SPINE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT msno FROM churn_train), b AS (SELECT DISTINCT msno FROM churn_score)
SELECT (SELECT COUNT(*) FROM a) AS train_users, (SELECT COUNT(*) FROM b) AS score_users,
       (SELECT COUNT(*) FROM a JOIN b USING (msno)) AS both,
       (SELECT COUNT(*) FROM (SELECT msno FROM a UNION SELECT msno FROM b)) AS either
"""
