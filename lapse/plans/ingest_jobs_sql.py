"""Check SQL (DuckDB dialect) for the load and extract jobs."""


def _d(col: str) -> str:
    return f"TRY_STRPTIME(CAST({col} AS VARCHAR), '%Y%m%d')::DATE"


INGEST_PAYMENTS_SQL = f"""
SELECT DISTINCT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
       is_auto_renew, {_d('transaction_date')} AS transaction_date,
       {_d('membership_expire_date')} AS membership_expire_date, is_cancel, seq
FROM payments
"""

INGEST_USER_LOGS_SQL = f"""
SELECT msno, {_d('date')} AS date, CAST(num_25 AS DOUBLE) AS num_25, CAST(num_50 AS DOUBLE) AS num_50,
       CAST(num_75 AS DOUBLE) AS num_75, CAST(num_985 AS DOUBLE) AS num_985,
       CAST(num_100 AS DOUBLE) AS num_100, CAST(num_unq AS DOUBLE) AS num_unq, total_secs
FROM user_logs
WHERE msno IS NOT NULL AND {_d('date')} IS NOT NULL AND num_25 IS NOT NULL AND num_50 IS NOT NULL
  AND num_75 IS NOT NULL AND num_985 IS NOT NULL AND num_100 IS NOT NULL AND num_unq IS NOT NULL
  AND total_secs IS NOT NULL
"""

INGEST_MEMBERS_SQL = f"""
SELECT msno, city, bd, gender, registered_via, {_d('registration_init_time')} AS registration_init_time,
       {_d('expiration_date')} AS expiration_date
FROM members
"""

EXTRACT_USER_SUBSET_SQL = """
SELECT * FROM user_logs
WHERE msno IN (SELECT msno FROM churn_train UNION SELECT msno FROM churn_score)
"""

SCORING_PAYMENT_EXTRACT_SQL = """
SELECT seq, * EXCLUDE (seq) FROM payments WHERE msno IN (SELECT msno FROM churn_score)
"""
