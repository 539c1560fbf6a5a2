"""Check SQL for the quarantined usage logs (DuckDB dialect)."""

QUARANTINE_USER_LOGS_SQL = """
WITH judged AS (
    SELECT *, CASE
        WHEN msno IS NULL OR date IS NULL OR num_25 IS NULL OR num_50 IS NULL OR num_75 IS NULL OR num_985 IS NULL
             OR num_100 IS NULL OR num_unq IS NULL OR total_secs IS NULL THEN 'incomplete'
        WHEN try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_date'
        WHEN least(num_25, num_50, num_75, num_985, num_100, num_unq) < 0 OR isnan(total_secs)
             OR total_secs NOT BETWEEN 0 AND 86400 THEN 'bad_value' END AS reason,
        row_number() OVER (PARTITION BY msno, date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs) AS copy
    FROM user_logs)
SELECT * EXCLUDE (reason, copy), coalesce(reason, 'repeat') AS reason FROM judged WHERE reason IS NOT NULL OR copy > 1
"""
