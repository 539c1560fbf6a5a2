"""Usage-window and member-profile jobs against brute-force SQL."""

import pytest

from lapse.plans import member_features as mjobs
from lapse.plans import member_features_sql as msql
from lapse.plans import usage_features as ujobs
from lapse.plans import usage_features_sql as usql
from tests.helpers import assert_same_rows, duckdb_with_tables, same_rows

CASES = [
    (ujobs.usage_month_features, usql.USAGE_MONTH_FEATURES_SQL),
    (ujobs.usage_week_features, usql.USAGE_WEEK_FEATURES_SQL),
    (ujobs.usage_year_features, usql.USAGE_YEAR_FEATURES_SQL),
    (ujobs.usage_window_features, usql.USAGE_WINDOW_FEATURES_SQL),
    (mjobs.member_flags, msql.MEMBER_FLAGS_SQL),
    (mjobs.member_date_parts, msql.MEMBER_DATE_PARTS_SQL),
    (mjobs.encode_gender, msql.ENCODE_GENDER_SQL),
    (mjobs.member_tenure, msql.MEMBER_TENURE_SQL),
    (mjobs.member_features, msql.MEMBER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, statement):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, data_dir), duckdb_with_tables(data_dir), statement) > 0


def test_approx_medians_are_close_in_rank(spark, sf001):
    """Sketch medians are values of the window whose rank is within 1% of the middle."""
    exact = ujobs.usage_month_features(spark, sf001)
    approx = ujobs.approx_usage_month_windows(spark, sf001)
    assert approx.columns == exact.columns
    non_median = [c for c in exact.columns if "_median_" not in c]
    missing, extra = same_rows(approx.select(non_median).collect(), exact.select(non_median).collect())
    assert not missing and not extra
    con = duckdb_with_tables(sf001)
    rows = {r["msno"]: r for r in approx.collect()}
    windows = {"last_1_month": (30, 0), "last_2_month": (60, 30)}
    values = con.execute("""
        SELECT msno, TRY_STRPTIME(CAST(date AS VARCHAR), '%Y%m%d')::DATE - DATE '2017-01-31' AS off,
               num_25, num_50, num_75, num_985, num_100, num_unq, total_secs
        FROM user_logs
        WHERE date IS NOT NULL AND num_25 IS NOT NULL AND num_50 IS NOT NULL AND num_75 IS NOT NULL
          AND num_985 IS NOT NULL AND num_100 IS NOT NULL AND num_unq IS NOT NULL
          AND total_secs IS NOT NULL AND TRY_STRPTIME(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
    """).fetchall()
    metrics = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]
    by_key = {}
    for msno, off, *vals in values:
        for w, (a, b) in windows.items():
            if -a <= off <= -b:
                for m, v in zip(metrics, vals):
                    by_key.setdefault((msno, w, m), []).append(float(v))
    checked = 0
    for msno, row in rows.items():
        for w in windows:
            for m in metrics:
                got = row[f"{w}_median_{m}"]
                vals = sorted(by_key.get((msno, w, m), []))
                if not vals:
                    assert got is None
                    continue
                n = len(vals)
                ranks = [i for i, v in enumerate(vals) if v == got]
                assert ranks, (msno, w, m, got)
                assert min(abs(r + 1 - n / 2) for r in ranks) <= 0.01 * n + 1, (msno, w, m)
                checked += 1
    assert checked > 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_tables_match_sql(spark, data_root, folder):
    from lapse.plans import feature_table, feature_table_sql
    data_dir = f"{data_root}/{folder}"
    con = duckdb_with_tables(data_dir)
    assert assert_same_rows(feature_table.training_feature_table(spark, data_dir), con,
                            feature_table_sql.TRAINING_FEATURE_TABLE_SQL) > 0
    assert assert_same_rows(feature_table.scoring_feature_table(spark, data_dir), con,
                            feature_table_sql.SCORING_FEATURE_TABLE_SQL) > 0
