"""Users with very many payment events: the chunked sequence path gives the same features."""

import pytest

from lapse.operators import payments as P
from lapse.plans import payment_features_sql as sql
from lapse.plans.families import TRAIN_CUTOFF, spine_users
from lapse.sources.tables import read_table
from tests.helpers import assert_same_rows, duckdb_with_tables, same_rows



def all_families():
    return P.transaction_feature_families(TRAIN_CUTOFF) + P.transaction_dynamics_families(TRAIN_CUTOFF)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_everyone_heavy_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    events = P.payment_events(read_table(spark, data_dir, "payments"), TRAIN_CUTOFF)
    got = P.payment_features(spine_users(spark, data_dir), events, all_families(), hot_events=0)
    statement = sql._select(sql.TRANSACTION_FEATURE_COLUMNS + sql.TRANSACTION_DYNAMICS_COLUMNS)
    assert assert_same_rows(got, duckdb_with_tables(data_dir), statement) > 0


def test_one_user_split_over_many_chunks(spark):
    # Made-up history: one user with 3,000 events (some on the same day, some repeated,
    # some with NULL fields) and a light user.
    rows = []
    for i in range(3000):
        day = 20150101 + (i // 3) % 28 + 100 * ((i // 84) % 12) + 10000 * (i // 1008)
        amount = None if i % 97 == 0 else 99 + (i % 5) * 50
        rows.append(("hot", 30 + i % 3, 30 if i % 7 else 90, 149, amount, i % 2, day, day + 30, int(i % 11 == 0), i))
    rows += rows[:40]
    rows += [("cold", 41, 30, 99, 99, 1, 20161201, 20170101, 0, 10_000)]
    schema = ("msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
              "actual_amount_paid int, is_auto_renew int, transaction_date int, membership_expire_date int, "
              "is_cancel int, seq long")
    pay = spark.createDataFrame(rows, schema)
    events = P.payment_events(pay, TRAIN_CUTOFF)
    spine = spark.createDataFrame([("hot",), ("cold",), ("none",)], "msno string")
    plain = P.payment_features(spine, events, all_families()).collect()
    chunked_rows = P.chunked_sequence(events.dropDuplicates(["msno", "seq"]), chunks=24)
    hot_events = events.where("msno = 'hot'").dropDuplicates(["seq"]).count()
    assert chunked_rows.where("msno = 'hot'").count() == hot_events > 2000
    assert chunked_rows.where("msno = 'hot' and not has_prev").count() == 1
    split = P.payment_features(spine, events, all_families(), hot_events=100).collect()
    missing, extra = same_rows(split, plain)
    assert not missing and not extra


def test_long_heavy_list_is_joined_by_shuffle(spark, sf001, monkeypatch):
    from lapse.operators import keys
    monkeypatch.setattr(keys, "BROADCAST_KEY_LIMIT", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = P.payment_events(read_table(spark, sf001, "payments"), TRAIN_CUTOFF)
        got = P.payment_features(spine_users(spark, sf001), events, all_families(), hot_events=0)
        assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()
        statement = sql._select(sql.TRANSACTION_FEATURE_COLUMNS + sql.TRANSACTION_DYNAMICS_COLUMNS)
        assert assert_same_rows(got, duckdb_with_tables(sf001), statement) > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_tasks_hold_few_events_however_many_there_are(spark, sf001, monkeypatch):
    monkeypatch.setattr(P, "EVENTS_PER_TASK", 500)
    events = P.payment_events(read_table(spark, sf001, "payments"), TRAIN_CUTOFF)
    rows = events.count()
    tasks = [n for n in P.distinct_records(events, rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    assert len(tasks) > rows // 1000 and max(tasks) < 2000
