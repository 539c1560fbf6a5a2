"""Payment feature jobs against brute-force SQL, at sf0.01 and on the table copy with odd rows."""

import pytest

from lapse.plans import payment_features as jobs
from lapse.plans import payment_features_sql as sql
from tests.helpers import assert_same_rows, duckdb_with_tables

CASES = [
    (jobs.transaction_counts, sql.TRANSACTION_COUNTS_SQL),
    (jobs.plan_days_stats, sql.PLAN_DAYS_STATS_SQL),
    (jobs.field_max_and_mode, sql.FIELD_MAX_AND_MODE_SQL),
    (jobs.first_transaction_age, sql.FIRST_TRANSACTION_AGE_SQL),
    (jobs.conditional_recency, sql.CONDITIONAL_RECENCY_SQL),
    (jobs.month_boundary_counts, sql.MONTH_BOUNDARY_COUNTS_SQL),
    (jobs.transaction_shares, sql.TRANSACTION_SHARES_SQL),
    (jobs.first_and_latest, sql.FIRST_AND_LATEST_SQL),
    (jobs.recent_change_flags, sql.RECENT_CHANGE_FLAGS_SQL),
    (jobs.latest_date_flags, sql.LATEST_DATE_FLAGS_SQL),
    (jobs.price_agreement, sql.PRICE_AGREEMENT_SQL),
    (jobs.change_counts, sql.CHANGE_COUNTS_SQL),
    (jobs.date_gap_stats, sql.DATE_GAP_STATS_SQL),
    (jobs.transaction_features, sql.TRANSACTION_FEATURES_SQL),
    (jobs.transaction_dynamics, sql.TRANSACTION_DYNAMICS_SQL),
    (jobs.feature_snapshot, sql.FEATURE_SNAPSHOT_SQL),
    (jobs.as_of_payments, sql.AS_OF_PAYMENTS_SQL),
    (jobs.payment_month_boundary_flags, sql.PAYMENT_MONTH_BOUNDARY_FLAGS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, statement):
    data_dir = f"{data_root}/{folder}"
    con = duckdb_with_tables(data_dir)
    n = assert_same_rows(job(spark, data_dir), con, statement)
    assert n > 0
