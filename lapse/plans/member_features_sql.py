"""Check SQL (DuckDB dialect) for the member-profile jobs."""


def _d(col: str) -> str:
    return f"TRY_STRPTIME(CAST({col} AS VARCHAR), '%Y%m%d')::DATE"


_FLAGS = """
CASE WHEN city = 1 THEN 2 ELSE 1 END AS city_is_one,
CASE WHEN bd = 0 THEN 2 ELSE 1 END AS age_is_zero,
CASE WHEN bd < 0 THEN 2 ELSE 1 END AS age_is_neg,
CASE WHEN bd > 100 THEN 2 ELSE 1 END AS age_larger_100,
CASE WHEN bd > 10 AND bd < 80 THEN 2 ELSE 1 END AS age_between_10_80,
CASE WHEN gender IS NULL THEN 2 ELSE 1 END AS gender_is_nan,
CASE WHEN registered_via = 7 THEN 2 ELSE 1 END AS register_via_is_7,
CASE WHEN registered_via = 9 THEN 2 ELSE 1 END AS register_via_is_9,
CASE WHEN registered_via = 13 THEN 2 ELSE 1 END AS register_via_is_13"""

_PARTS = f"""
CAST(YEAR({_d('registration_init_time')}) AS INTEGER) AS register_init_year,
CAST(YEAR({_d('expiration_date')}) AS INTEGER) AS expiration_year,
CAST(DAYOFYEAR({_d('expiration_date')}) AS INTEGER) AS expiration_date_dayofyear,
CAST(MONTH({_d('expiration_date')}) AS INTEGER) AS expiration_date_month,
CAST(YEAR({_d('expiration_date')}) AS INTEGER) AS expiration_date_year"""

_GENDER = "CASE WHEN gender = 'male' THEN 1 WHEN gender = 'female' THEN 0 END"

MEMBER_FLAGS_SQL = f"SELECT msno, {_FLAGS} FROM members"

MEMBER_DATE_PARTS_SQL = f"SELECT msno, {_PARTS} FROM members"

ENCODE_GENDER_SQL = f"SELECT msno, CAST({_GENDER} AS INTEGER) AS gender FROM members"

MEMBER_TENURE_SQL = f"""
SELECT msno, CAST(DATE '2017-02-28' - {_d('registration_init_time')} AS INTEGER) AS tenure_days FROM members
"""

def member_features_sql(spine_table: str = "churn_train") -> str:
    return f"""
WITH spine AS (SELECT DISTINCT msno FROM {spine_table}),
prof AS (
  SELECT msno AS p_msno, city, bd, CAST({_GENDER} AS INTEGER) AS gender, registered_via,
         registration_init_time, expiration_date, {_FLAGS}, {_PARTS}
  FROM members
)
SELECT s.msno, p.* EXCLUDE (p_msno) FROM spine s LEFT JOIN prof p ON p.p_msno = s.msno
"""


MEMBER_FEATURES_SQL = member_features_sql()
