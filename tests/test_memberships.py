"""Membership periods, retention and the audit of labels, against SQL and worked cases."""

import datetime as dt

import pytest

from lapse.operators import memberships as M
from lapse.plans import membership_jobs as J
from lapse.plans import membership_jobs_sql as SQL
from lapse.plans import renewal_labels, renewal_labels_sql
from lapse.sources.schemas import PAYMENTS
from lapse.sources.tables import read_table

from .helpers import assert_same_rows, duckdb_with_tables

JOBS = [(J.membership_periods, SQL.MEMBERSHIP_PERIODS_SQL), (J.retention_by_start_month, SQL.RETENTION_BY_START_MONTH_SQL),
        (J.label_audit, SQL.LABEL_AUDIT_SQL), (renewal_labels.monthly_churn_labels, renewal_labels_sql.MONTHLY_CHURN_LABELS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_equal_sql(spark, data_root, folder, job, sql):
    data = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, data), duckdb_with_tables(data), sql) > 0


def record(seq, day, expires, cancel=0, plan=30, paid=100, user="a"):
    return {"msno": user, "payment_method_id": 1, "payment_plan_days": plan, "plan_list_price": 100, "actual_amount_paid": paid,
            "is_auto_renew": 0, "transaction_date": day, "membership_expire_date": expires, "is_cancel": cancel, "seq": seq}


def payments(spark, *records):
    return spark.createDataFrame([tuple(r[f.name] for f in PAYMENTS.fields) for r in records], PAYMENTS)


def test_period_ends_after_thirty_days_without_payment(spark):
    rows = payments(spark, record(1, 20160101, 20160131), record(2, 20160301, 20160331), record(3, 20160430, None, paid=None),
                    record(3, 20160430, None, paid=None), record(4, 20160505, 19700101, cancel=1), record(5, 20160605, 20160705),
                    record(6, 20170101, 20170101, cancel=None, user="b"))
    got = M.membership_periods(rows).orderBy("period").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, dt.date(2016, 1, 1), dt.date(2016, 5, 5), 3, 1, 200), ("a", 2, dt.date(2016, 6, 5), dt.date(2016, 7, 5), 1, 0, 100)]


def test_records_of_one_user_may_lie_in_many_tasks(spark, sf001):
    records = read_table(spark, sf001, "payments").withColumn("msno", M.F.lit("one"))
    few, many = (sorted(map(tuple, M.membership_periods(records, -20, n).collect())) for n in (1, 23))
    assert few == many and len(few) > 23


def test_mark_of_a_shorter_month_is_its_last_day(spark):
    periods = spark.createDataFrame([(dt.date(2016, 1, 31), dt.date(2016, 2, 29))], "starts date, ends date")
    got = M.retention(periods, dt.date(2016, 4, 30)).orderBy("months").collect()
    assert [tuple(r) for r in got] == [(dt.date(2016, 1, 1), 1, 1, 1, 1.0), (dt.date(2016, 1, 1), 2, 1, 0, 0.0)]
    assert M.retention(periods, None).count() == 0
