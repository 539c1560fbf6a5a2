"""Check SQL for the monthly churn labels (DuckDB dialect)."""

MONTHLY_CHURN_LABELS_SQL = """
WITH events AS (
    SELECT DISTINCT seq, msno, is_cancel, CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
           CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS expires
    FROM payments),
cutoffs AS (
    SELECT last_day(CAST(m AS DATE)) AS cutoff FROM range(DATE '2015-01-01', DATE '2017-02-01', INTERVAL 1 MONTH) t(m)),
latest AS (
    SELECT cutoff, msno, arg_max(expires, (day, seq)) AS expires
    FROM cutoffs JOIN events ON day <= cutoff WHERE expires IS NOT NULL GROUP BY cutoff, msno)
SELECT cutoff, msno, expires, CASE WHEN EXISTS (
    SELECT 1 FROM events e WHERE e.msno = l.msno AND e.is_cancel = 0 AND e.day > l.cutoff AND e.day <= l.expires + 30) THEN 0 ELSE 1 END AS is_churn
FROM latest l WHERE expires > cutoff AND expires <= last_day(cutoff + 1)
"""
