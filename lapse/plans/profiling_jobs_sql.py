"""Check SQL (DuckDB dialect) for the profiling jobs."""

_TABLES = ("payments", "user_logs", "members", "churn_train", "churn_score")
_NCOLS = {"payments": 10, "user_logs": 9, "members": 7, "churn_train": 2, "churn_score": 2}

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, {_NCOLS[t]} AS columns, "
    f"COUNT(DISTINCT msno) AS distinct_msno, COUNT(*) = COUNT(DISTINCT msno) AS msno_unique FROM {t}"
    for t in _TABLES)

DISTINCT_USERS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(DISTINCT msno) AS users, COUNT(*) AS rows FROM {t}" for t in _TABLES)

LABEL_BALANCE_SQL = """
SELECT is_churn, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM churn_train GROUP BY is_churn
"""

COVERAGE_BY_LABEL_SQL = """
WITH r AS (
  SELECT is_churn, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE msno IN (SELECT msno FROM churn_score)) AS rows_in_score
  FROM churn_train GROUP BY is_churn
),
m AS (
  SELECT l.is_churn, COUNT(*) AS members_rows
  FROM members JOIN (SELECT DISTINCT msno, is_churn FROM churn_train) l USING (msno)
  GROUP BY l.is_churn
)
SELECT r.is_churn, r.rows, r.rows_in_score, COALESCE(m.members_rows, 0) AS members_rows
FROM r LEFT JOIN m USING (is_churn)
"""

MEMBER_VALUE_COUNTS_SQL = """
SELECT column_name, value, COUNT(*) AS count FROM (
  SELECT 'city' AS column_name, CAST(city AS VARCHAR) AS value FROM members
  UNION ALL SELECT 'registered_via', CAST(registered_via AS VARCHAR) FROM members
  UNION ALL SELECT 'registration_init_time', CAST(registration_init_time AS VARCHAR) FROM members
  UNION ALL SELECT 'registration_init_year',
         COALESCE(CAST(YEAR(TRY_STRPTIME(CAST(registration_init_time AS VARCHAR), '%Y%m%d')) AS VARCHAR), 'nan')
         FROM members
  UNION ALL SELECT 'bd', CAST(bd AS VARCHAR) FROM members
  UNION ALL SELECT 'bd_0_100', CAST(bd AS VARCHAR) FROM members WHERE bd BETWEEN 0 AND 100
  UNION ALL SELECT 'bd_10_80', CAST(bd AS VARCHAR) FROM members WHERE bd BETWEEN 10 AND 80
  UNION ALL SELECT 'gender', COALESCE(gender, 'nan') FROM members
) GROUP BY column_name, value
"""

PAYMENT_VALUE_COUNTS_SQL = """
SELECT column_name, value, COUNT(*) AS count FROM (
  SELECT 'payment_method_id' AS column_name, CAST(payment_method_id AS VARCHAR) AS value FROM payments
  UNION ALL SELECT 'transaction_date', CAST(transaction_date AS VARCHAR) FROM payments
) GROUP BY column_name, value
"""

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, QUANTILE_CONT({c}, 0.25) AS p25, QUANTILE_CONT({c}, 0.5) AS p50, "
    f"QUANTILE_CONT({c}, 0.75) AS p75, CAST(MAX({c}) AS DOUBLE) AS max FROM members"
    for c in ("bd", "city", "registered_via"))

HISTOGRAM_BY_LABEL_SQL = """
WITH long AS (
  SELECT column_name, is_churn, value FROM (
    SELECT l.is_churn,
           CAST(DATE '2017-02-28' - TRY_STRPTIME(CAST(m.registration_init_time AS VARCHAR), '%Y%m%d')::DATE AS DOUBLE) AS tenure_days,
           CAST(m.registered_via AS DOUBLE) AS registered_via, CAST(m.city AS DOUBLE) AS city
    FROM members m JOIN (SELECT DISTINCT msno, is_churn FROM churn_train) l USING (msno)
  ) UNPIVOT (value FOR column_name IN (tenure_days, registered_via, city))
),
edges AS (SELECT column_name, MIN(value) AS lo, (MAX(value) - MIN(value)) / 20 AS width FROM long GROUP BY column_name),
n AS (SELECT column_name, is_churn, COUNT(*) AS n FROM long GROUP BY column_name, is_churn),
binned AS (
  SELECT l.column_name, l.is_churn, e.lo, e.width,
         CASE WHEN e.width = 0 THEN 1 ELSE LEAST(CAST(FLOOR((l.value - e.lo) / e.width) AS INTEGER) + 1, 20) END AS bin
  FROM long l JOIN edges e USING (column_name)
)
SELECT b.column_name, b.is_churn, b.bin, b.lo + (b.bin - 1) * b.width AS lower, b.lo + b.bin * b.width AS upper,
       COUNT(*) AS count,
       CASE WHEN b.width > 0 THEN COUNT(*) / (ANY_VALUE(n.n) * b.width) END AS density
FROM binned b JOIN n USING (column_name, is_churn)
GROUP BY b.column_name, b.is_churn, b.bin, b.lo, b.width
"""
