"""Check SQL (DuckDB dialect) for the wide feature tables: the per-family statements
joined on ``msno``."""

from lapse.plans.member_features_sql import member_features_sql
from lapse.plans.payment_features_sql import (TRANSACTION_DYNAMICS_COLUMNS, TRANSACTION_FEATURE_COLUMNS,
                                              _select)
from lapse.plans.usage_features_sql import usage_sql


def feature_table_sql(spine_table: str, cutoff: str) -> str:
    parts = [
        ("x1", _select(TRANSACTION_FEATURE_COLUMNS, spine_table, cutoff)),
        ("a10", usage_sql((("last_1_month", 30, 0), ("last_2_month", 60, 30)), cutoff, spine_table)),
        ("x2", _select(TRANSACTION_DYNAMICS_COLUMNS, spine_table, cutoff)),
        ("a11", usage_sql((("last_1_week", 7, 0), ("last_2_week", 14, 7)), cutoff, spine_table)),
        ("mf", member_features_sql(spine_table)),
    ]
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in parts)
    selects = ", ".join(f"{name}.* EXCLUDE (msno)" for name, _ in parts)
    joins = " ".join(f"JOIN {name} USING (msno)" for name, _ in parts[1:])
    return f"WITH {ctes}\nSELECT x1.msno, {selects} FROM x1 {joins}"


TRAINING_FEATURE_TABLE_SQL = feature_table_sql("churn_train", "2017-01-31")
SCORING_FEATURE_TABLE_SQL = feature_table_sql("churn_score", "2017-02-28")
