"""Check SQL (DuckDB dialect) for the streaming jobs' final result."""

STREAM_TRANSACTION_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM payments)
SELECT msno, COUNT(is_cancel) AS trans_all_time, COUNT(*) FILTER (WHERE is_cancel = 1) AS trans_cancel_time,
       COUNT(*) FILTER (WHERE is_auto_renew = 1) AS is_auto_renew_count,
       TRY_STRPTIME(CAST(MAX(transaction_date) AS VARCHAR), '%Y%m%d')::DATE AS last_transaction_date
FROM r GROUP BY msno
"""

STREAM_MONTHLY_LISTENING_SQL = """
WITH r AS (
    SELECT DISTINCT *, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM user_logs)
SELECT msno, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT day) AS days,
       CAST(sum(num_25 + num_50 + num_75 + num_985 + num_100) AS BIGINT) AS plays, CAST(sum(num_100) AS BIGINT) AS full_plays,
       sum(total_secs) AS total_secs
FROM r
WHERE day IS NOT NULL AND least(num_25, num_50, num_75, num_985, num_100, num_unq) >= 0 AND total_secs BETWEEN 0 AND 86400
  AND num_25 + num_50 + num_75 + num_985 + num_100 + num_unq IS NOT NULL
GROUP BY ALL
"""
