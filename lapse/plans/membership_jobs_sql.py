"""Check SQL for the membership jobs (DuckDB dialect)."""

from lapse.plans.renewal_labels_sql import MONTHLY_CHURN_LABELS_SQL

MEMBERSHIP_PERIODS_SQL = """
WITH stated AS (
    SELECT DISTINCT seq, msno, is_cancel, payment_plan_days, actual_amount_paid,
           CAST(strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
           NULLIF(CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE), DATE '1970-01-01') AS stated
    FROM payments),
events AS (
    SELECT *, COALESCE(stated, CASE WHEN is_cancel = 1 THEN day ELSE day + payment_plan_days END) AS expires FROM stated),
opening AS (
    SELECT *, CASE WHEN day <= lag(expires) OVER (PARTITION BY msno ORDER BY day, seq) + 30 THEN 0 ELSE 1 END AS opens FROM events),
placed AS (
    SELECT *, sum(opens) OVER (PARTITION BY msno ORDER BY day, seq) AS place FROM opening),
periods AS (
    SELECT msno, place, min(day) FILTER (WHERE is_cancel = 0) AS starts, arg_max(expires, (day, seq)) AS last_expiry,
           count(*) FILTER (WHERE is_cancel = 0) AS payments, count(*) FILTER (WHERE is_cancel = 1) AS cancellations,
           COALESCE(sum(actual_amount_paid) FILTER (WHERE is_cancel = 0), 0) AS paid
    FROM placed GROUP BY msno, place)
SELECT msno, CAST(row_number() OVER (PARTITION BY msno ORDER BY place) AS INT) AS period, starts, greatest(starts, last_expiry) AS ends,
       payments, cancellations, CAST(paid AS BIGINT) AS paid
FROM periods WHERE payments > 0
"""

RETENTION_BY_START_MONTH_SQL = f"""
WITH periods AS ({MEMBERSHIP_PERIODS_SQL}),
known AS (SELECT CAST(strptime(CAST(max(transaction_date) AS VARCHAR), '%Y%m%d') AS DATE) AS last_day FROM payments),
marks AS (
    SELECT starts, ends, CAST(k AS INT) AS months, CAST(starts + to_months(CAST(k AS INT)) AS DATE) AS mark
    FROM periods, range(1, 1200) r(k), known WHERE CAST(starts + to_months(CAST(k AS INT)) AS DATE) + 30 <= last_day)
SELECT CAST(date_trunc('month', starts) AS DATE) AS start_month, months, count(*) AS memberships,
       count(*) FILTER (WHERE ends >= mark) AS retained, count(*) FILTER (WHERE ends >= mark) / count(*) AS share
FROM marks GROUP BY ALL
"""

LABEL_AUDIT_SQL = f"""
WITH labels AS ({MONTHLY_CHURN_LABELS_SQL}),
listed AS (
    SELECT msno, CASE WHEN count(DISTINCT is_churn) = 1 THEN min(is_churn) END AS is_churn FROM churn_train GROUP BY msno)
SELECT t.msno, t.is_churn, l.expires, l.is_churn AS paid_churn,
       CASE WHEN t.is_churn IS NULL THEN 'conflicting' WHEN l.msno IS NULL THEN 'not_due'
            WHEN t.is_churn = l.is_churn THEN 'agrees' ELSE 'contradicts' END AS verdict
FROM listed t LEFT JOIN labels l ON l.msno = t.msno AND l.cutoff = DATE '2017-01-31'
"""
