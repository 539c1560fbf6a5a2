"""Check SQL (DuckDB dialect) for the model-input jobs that have a fixed result."""

from lapse.plans.member_features_sql import MEMBER_FEATURES_SQL
from lapse.plans.payment_features_sql import TRANSACTION_FEATURE_COLUMNS, TRANSACTION_FEATURES_SQL

_PROFILE = ("city", "bd", "gender", "registered_via", "registration_init_time", "expiration_date",
            "city_is_one", "age_is_zero", "age_is_neg", "age_larger_100", "age_between_10_80",
            "gender_is_nan", "register_via_is_7", "register_via_is_9", "register_via_is_13",
            "register_init_year", "expiration_year", "expiration_date_dayofyear",
            "expiration_date_month", "expiration_date_year")

FEATURE_MATRIX_SQL = f"""
WITH mf AS ({MEMBER_FEATURES_SQL}),
lab AS (SELECT DISTINCT msno, is_churn FROM churn_train)
SELECT mf.msno, CAST(lab.is_churn AS INTEGER) AS label,
       [{", ".join(f"COALESCE(CAST(mf.{c} AS DOUBLE), 0.0)" for c in _PROFILE)}] AS features
FROM mf JOIN lab USING (msno)
"""

_POSITIONS = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(TRANSACTION_FEATURE_COLUMNS))

DROP_DOMINATED_FEATURES_SQL = f"""
WITH tf AS ({TRANSACTION_FEATURES_SQL}),
wide AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in TRANSACTION_FEATURE_COLUMNS)} FROM tf),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(TRANSACTION_FEATURE_COLUMNS)}))),
counts AS (SELECT feature, value, COUNT(*) AS n FROM long GROUP BY feature, value),
per AS (
  SELECT feature, COUNT(*) AS n_values, MAX(n) FILTER (WHERE value IS NOT NULL) AS top
  FROM counts GROUP BY feature
),
pos AS (SELECT * FROM (VALUES {_POSITIONS}) t(feature, position))
SELECT pos.feature, CAST(pos.position AS INTEGER) AS position
FROM pos JOIN per USING (feature)
WHERE NOT (per.n_values <= 8 AND COALESCE(per.top, 0) > 0.8 * (SELECT COUNT(*) FROM tf))
"""
