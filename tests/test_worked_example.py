"""A hand-worked example: four made-up users, cutoff 2017-01-31.

User a has five payments (one after the cutoff and two on the same day), b one payment on
the cutoff, c only a profile, d nothing. The expected values are worked out by hand.
"""

import datetime as dt

import pytest

from lapse.operators import cohorts as C
from lapse.operators import payments as P
from lapse.operators import usage as U

T = dt.date(2017, 1, 31)

PAYMENTS = [
    ("a", 41, 30, 149, 149, 1, 20161101, 20161201, 0, 1),
    ("a", 36, 30, 149, 149, 1, 20161130, 20161231, 0, 2),
    ("a", 36, 90, 399, 350, 0, 20170110, 20170410, 0, 3),
    ("a", 36, 7, 49, 49, 0, 20170110, 20170110, 1, 4),
    ("a", 50, 30, 149, 149, 1, 20170205, 20170307, 0, 5),
    ("b", 40, 30, 99, 99, 1, 20170131, 20170228, 0, 6),
]
PAY_SCHEMA = ("msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
              "actual_amount_paid int, is_auto_renew int, transaction_date int, "
              "membership_expire_date int, is_cancel int, seq long")


@pytest.fixture(scope="module")
def features(spark):
    pay = spark.createDataFrame(PAYMENTS, PAY_SCHEMA)
    spine = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "msno string")
    fams = P.transaction_feature_families(T) + P.transaction_dynamics_families(T)
    rows = P.payment_features(spine, P.payment_events(pay, T), fams).collect()
    return {r.msno: r.asDict() for r in rows}


EXPECTED = {
    "trans_all_time": (4, 1, 0, 0),
    "cancel_freq": (0.25, 0.0, None, None),
    "trans_plan_days_median": (30.0, 30.0, 0.0, 0.0),
    "max_count_payment_method_id": (41, 40, 0, 0),
    "tran_start_to_end": (91, 0, 0, 0),
    "last_cancel_to_end": (21, 0, 0, 0),
    "latest_payment_plan_days": (7, 30, 0, 0),
    "last_payment_plan_days_12_change": (1, 0, 0, 0),
    "exp_is_month_end": (1, 1, 0, 0),
    "plan_actual_equal_count_freq": (0.75, None, None, None),
    "payment_method_id_noeq_count": (1, None, None, None),
    "transaction_date_median": (29.0, None, None, None),
    "membership_expire_date_min": (-90, None, None, None),
}


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_worked_values(features, column):
    got = tuple(features[u][column] for u in "abcd")
    assert got == EXPECTED[column]


def test_mode_differs_from_max(spark):
    pay = spark.createDataFrame(PAYMENTS, PAY_SCHEMA)
    spine = spark.createDataFrame([("a",)], "msno string")
    row = P.payment_features(spine, P.payment_events(pay, T), [P.field_max_and_mode(with_mode=True)]).first()
    assert row.max_count_payment_method_id == 41 and row.mode_payment_method_id == 36


def test_zero_fill_gives_true_shares(spark):
    pay = spark.createDataFrame(PAYMENTS, PAY_SCHEMA)
    spine = spark.createDataFrame([("b",)], "msno string")
    row = P.payment_features(spine, P.payment_events(pay, T), [P.price_agreement(zero_fill=True)]).first()
    assert row.plan_actual_equal_count_freq == 1.0 and row.plan_actual_noequal_count == 0


def test_recency_can_keep_never_as_null(spark):
    pay = spark.createDataFrame(PAYMENTS, PAY_SCHEMA)
    spine = spark.createDataFrame([("b",)], "msno string")
    row = P.payment_features(spine, P.payment_events(pay, T), [P.conditional_recency(T, never=None)]).first()
    assert row.last_cancel_to_end is None and row.last_no_cancel_to_end == 0


def test_later_rows_and_other_users_change_nothing(spark, features):
    extra = PAYMENTS + [("a", 99, 1, 1, 1, 0, 20170301, 20170302, 1, 7),
                        ("z", 1, 1, 1, 1, 1, 20170101, 20170102, 1, 8),
                        PAYMENTS[0]]
    pay = spark.createDataFrame(extra, PAY_SCHEMA)
    spine = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "msno string")
    fams = P.transaction_feature_families(T) + P.transaction_dynamics_families(T)
    again = {r.msno: r.asDict() for r in P.payment_features(spine, P.payment_events(pay, T), fams).collect()}
    assert again == features


def test_cohorts(spark):
    pay = spark.createDataFrame(PAYMENTS, PAY_SCHEMA)
    members = spark.createDataFrame([("a",), ("c",)], "msno string")
    spine = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "msno string")
    got = {r.msno: r.cohort for r in C.assign_cohorts(spine, pay, members, T).collect()}
    assert got == {"a": "history", "b": "history", "c": "profile_only", "d": "unknown"}


def test_usage_windows_share_boundary_days(spark):
    logs = spark.createDataFrame(
        [("a", 20161201, 100.0), ("a", 20161202, 2.0), ("a", 20170101, 4.0), ("a", 20170124, 6.0),
         ("a", 20170131, 20.0), ("a", 20170201, 100.0)], "msno string, date int, x double")
    spine = spark.createDataFrame([("a",)], "msno string")
    windows = U.MONTH_WINDOWS + U.WEEK_WINDOWS + U.YEAR_WINDOWS
    row = U.usage_window_stats(spine, logs, T, windows, metrics=("x",)).first()
    assert (row.last_1_month_mean_x, row.last_1_month_median_x) == (10.0, 6.0)
    assert (row.last_2_month_mean_x, row.last_2_month_median_x) == (3.0, 3.0)
    assert (row.last_1_week_mean_x, row.last_1_week_median_x) == (13.0, 13.0)
    assert (row.last_2_week_mean_x, row.last_2_week_median_x) == (6.0, 6.0)
    assert row.last_1_year_mean_x is None and row.last_1_year_median_x is None
