"""Check SQL (DuckDB dialect) for the drill-down jobs."""

_CANCELLED = "SELECT DISTINCT msno FROM payments WHERE is_cancel = 1"

ACTIVE_SINCE_SQL = f"""
SELECT p.* FROM payments p
WHERE p.msno IN ({_CANCELLED})
  AND p.msno IN (SELECT msno FROM payments GROUP BY msno HAVING MAX(transaction_date) >= 20160630)
"""

MAX_DATE_PER_USER_SQL = f"""
SELECT msno, TRY_STRPTIME(CAST(MAX(transaction_date) AS VARCHAR), '%Y%m%d')::DATE AS last_transaction_date,
       CASE WHEN MAX(transaction_date) >= 20160630 THEN 1 ELSE 0 END AS active_late
FROM payments WHERE msno IN ({_CANCELLED}) GROUP BY msno
"""

MAX_BY_DATE_SQL = """
SELECT TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE AS transaction_date,
       MAX(msno) AS msno, MAX(payment_method_id) AS payment_method_id,
       MAX(payment_plan_days) AS payment_plan_days, MAX(plan_list_price) AS plan_list_price,
       MAX(actual_amount_paid) AS actual_amount_paid, MAX(is_auto_renew) AS is_auto_renew,
       MAX(TRY_STRPTIME(CAST(membership_expire_date AS VARCHAR), '%Y%m%d')::DATE) AS membership_expire_date,
       MAX(is_cancel) AS is_cancel, MAX(seq) AS seq
FROM payments GROUP BY 1
"""

SORTED_HISTORY_HEAD_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY msno, transaction_date, seq) AS INTEGER) AS pos, *
FROM payments WHERE msno IN ({_CANCELLED})
ORDER BY msno, transaction_date, seq LIMIT 30000
"""

USER_PAYMENT_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
         is_auto_renew,
         TRY_STRPTIME(CAST(transaction_date AS VARCHAR), '%Y%m%d')::DATE AS transaction_date,
         TRY_STRPTIME(CAST(membership_expire_date AS VARCHAR), '%Y%m%d')::DATE AS membership_expire_date,
         is_cancel, seq
  FROM payments WHERE msno = (SELECT MAX(msno) FROM churn_score)
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY transaction_date, seq) AS INTEGER) AS pos, * FROM r
"""

CANCEL_HISTORY_EXPORT_SQL = f"""
SELECT CASE WHEN msno IN ({_CANCELLED}) THEN 'cancelled' ELSE 'never' END AS "group",
       COUNT(DISTINCT msno) AS users, COUNT(*) AS rows
FROM payments GROUP BY 1
"""
