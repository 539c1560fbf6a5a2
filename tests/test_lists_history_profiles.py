"""User-list, drill-down, profiling and scoring jobs against brute-force SQL."""

import pytest

from lapse.plans import cohort_jobs, cohort_jobs_sql, history_jobs, history_jobs_sql
from lapse.plans import profiling_jobs, profiling_jobs_sql, scoring_jobs, scoring_jobs_sql
from tests.helpers import assert_same_rows, duckdb_with_tables

CASES = [
    (cohort_jobs.assign_cohorts, cohort_jobs_sql.ASSIGN_COHORTS_SQL),
    (cohort_jobs.keep_listed_users, cohort_jobs_sql.KEEP_LISTED_USERS_SQL),
    (cohort_jobs.drop_listed_users, cohort_jobs_sql.DROP_LISTED_USERS_SQL),
    (cohort_jobs.cohort_churn_rates, cohort_jobs_sql.COHORT_CHURN_RATES_SQL),
    (cohort_jobs.spine_overlap, cohort_jobs_sql.SPINE_OVERLAP_SQL),
    (history_jobs.active_since, history_jobs_sql.ACTIVE_SINCE_SQL),
    (history_jobs.max_date_per_user, history_jobs_sql.MAX_DATE_PER_USER_SQL),
    (history_jobs.max_by_date, history_jobs_sql.MAX_BY_DATE_SQL),
    (history_jobs.sorted_history_head, history_jobs_sql.SORTED_HISTORY_HEAD_SQL),
    (history_jobs.user_payment_history, history_jobs_sql.USER_PAYMENT_HISTORY_SQL),
    (history_jobs.cancel_history_export, history_jobs_sql.CANCEL_HISTORY_EXPORT_SQL),
    (profiling_jobs.table_profile, profiling_jobs_sql.TABLE_PROFILE_SQL),
    (profiling_jobs.distinct_users, profiling_jobs_sql.DISTINCT_USERS_SQL),
    (profiling_jobs.label_balance, profiling_jobs_sql.LABEL_BALANCE_SQL),
    (profiling_jobs.coverage_by_label, profiling_jobs_sql.COVERAGE_BY_LABEL_SQL),
    (profiling_jobs.member_value_counts, profiling_jobs_sql.MEMBER_VALUE_COUNTS_SQL),
    (profiling_jobs.payment_value_counts, profiling_jobs_sql.PAYMENT_VALUE_COUNTS_SQL),
    (profiling_jobs.numeric_summary, profiling_jobs_sql.NUMERIC_SUMMARY_SQL),
    (profiling_jobs.histogram_by_label, profiling_jobs_sql.HISTOGRAM_BY_LABEL_SQL),
    (scoring_jobs.carry_forward_baseline, scoring_jobs_sql.CARRY_FORWARD_BASELINE_SQL),
    (scoring_jobs.write_predictions, scoring_jobs_sql.WRITE_PREDICTIONS_SQL),
    (scoring_jobs.score_by_cohort, scoring_jobs_sql.SCORE_BY_COHORT_SQL),
    (scoring_jobs.score_summary, scoring_jobs_sql.SCORE_SUMMARY_SQL),
    (scoring_jobs.log_loss, scoring_jobs_sql.LOG_LOSS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, statement):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, data_dir), duckdb_with_tables(data_dir), statement) > 0


def test_approx_distinct_users_within_bounds(spark, sf001):
    exact = {r["table_name"]: r for r in profiling_jobs.distinct_users(spark, sf001).collect()}
    for r in profiling_jobs.approx_distinct_users(spark, sf001).collect():
        e = exact[r["table_name"]]
        assert r["rows"] == e["rows"]
        tol = 1 if e["users"] < 50 else 0.02 * e["users"]
        assert abs(r["users"] - e["users"]) <= tol


def test_density_integrates_to_about_one(spark, sf001):
    rows = profiling_jobs.density_by_label(spark, sf001).collect()
    curves = {}
    for r in rows:
        curves.setdefault((r["column_name"], r["is_churn"]), []).append((r["x"], r["density"] or 0.0))
    assert {c for c, _ in curves} == {"tenure_days", "registered_via", "city"}
    for key, pts in curves.items():
        pts.sort()
        assert len(pts) == 64
        assert all(d >= 0 for _, d in pts)
        area = sum((x1 - x0) * (d0 + d1) / 2 for (x0, d0), (x1, d1) in zip(pts, pts[1:]))
        if key[0] == "tenure_days":
            assert 0.5 < area < 1.05, (key, area)


def test_density_matches_brute_force_kernel(spark, sf001):
    import math
    from lapse.plans.profiling_jobs import _profile_long
    long = [(r.column_name, r.is_churn, r.value) for r in _profile_long(spark, sf001).collect()]
    got = {(r.column_name, r.is_churn, r.point): (r.x, r.density)
           for r in profiling_jobs.density_by_label(spark, sf001).collect()}
    by_col = {}
    for c, y, v in long:
        by_col.setdefault(c, {}).setdefault(y, []).append(v)
    for c, classes in by_col.items():
        values = [v for vs in classes.values() for v in vs]
        lo, hi = min(values), max(values)
        for y, vs in classes.items():
            n = len(vs)
            mean = sum(vs) / n
            sd = math.sqrt(sum((v - mean) ** 2 for v in vs) / (n - 1)) if n > 1 else 0.0
            h = n ** -0.2 * sd
            for i in (0, 17, 40, 63):
                x, density = got[(c, y, i)]
                assert math.isclose(x, lo + i * (hi - lo) / 63, rel_tol=1e-9, abs_tol=1e-9)
                if h == 0:
                    assert density is None
                    continue
                expected = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in vs) / (n * h * math.sqrt(2 * math.pi))
                assert math.isclose(density, expected, rel_tol=1e-6, abs_tol=1e-12)
