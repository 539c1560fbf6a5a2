"""Loads, extracts, user-disjoint layout and the family backfill."""

import pytest
from pyspark.sql import functions as F

from lapse.plans import ingest_jobs, ingest_jobs_sql
from lapse.plans.families import feature_store, family_params, SPINES
from lapse.sources import sinks
from lapse.sources.files import list_files
from lapse.sources.tables import SchemaMismatch, read_declared
from lapse.sources.schemas import PAYMENTS
from tests.helpers import assert_same_rows, duckdb_with_tables

CASES = [
    (ingest_jobs.ingest_payments, ingest_jobs_sql.INGEST_PAYMENTS_SQL),
    (ingest_jobs.ingest_user_logs, ingest_jobs_sql.INGEST_USER_LOGS_SQL),
    (ingest_jobs.ingest_members, ingest_jobs_sql.INGEST_MEMBERS_SQL),
    (ingest_jobs.extract_user_subset, ingest_jobs_sql.EXTRACT_USER_SUBSET_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, statement):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, data_dir), duckdb_with_tables(data_dir), statement) > 0


def test_mistyped_or_missing_column_fails(spark, tmp_path):
    # A made-up payments file whose seq is text and whose is_cancel is absent.
    df = spark.createDataFrame([("u1", 1, 30, 99, 99, 1, 20170101, 20170201, "7")],
                               "msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
                               "actual_amount_paid int, is_auto_renew int, transaction_date int, "
                               "membership_expire_date int, seq string")
    path = str(tmp_path / "payments.parquet")
    df.write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        read_declared(spark, path, PAYMENTS)
    assert "is_cancel" in str(err.value) and "seq" in str(err.value)


def test_extract_files_are_bounded(spark, sf001, tmp_path):
    out = str(tmp_path / "subset")
    rows = ingest_jobs.extract_user_subset(spark, sf001, out_dir=out, max_rows=5000)
    assert rows.count() > 5000
    for f in list_files(spark, out, ".parquet"):
        assert spark.read.parquet(f).count() <= 5000


def test_payment_parts_are_user_disjoint(spark, sf001, tmp_path):
    out = str(tmp_path / "parts")
    stored = ingest_jobs.partition_payments_by_user(spark, sf001, out_dir=out)
    raw = spark.read.parquet(f"{sf001}/payments.parquet")
    assert stored.drop("part").exceptAll(raw).count() == 0 and raw.exceptAll(stored.drop("part")).count() == 0
    assert stored.groupBy("msno").agg(F.count_distinct("part").alias("k")).where("k > 1").count() == 0
    one = ingest_jobs.read_payment_part(spark, out, 3)
    assert "PartitionFilters: [isnotnull(part" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == stored.where("part = 3").count()
    again = ingest_jobs.partition_payments_by_user(spark, sf001, out_dir=str(tmp_path / "parts2"))
    assert again.exceptAll(stored).count() == 0


def test_backfill_stores_every_family_and_skips_on_rerun(spark, sf001):
    summary = {(r.family, r.cutoff.isoformat()): (r.rows, r.features)
               for r in ingest_jobs.feature_backfill(spark, sf001).collect()}
    features = {"transaction_features": 54, "transaction_dynamics": 32, "usage_month_features": 56,
                "usage_week_features": 56, "usage_year_features": 56}
    train = spark.read.parquet(f"{sf001}/churn_train.parquet").select("msno").distinct().count()
    score = spark.read.parquet(f"{sf001}/churn_score.parquet").select("msno").distinct().count()
    assert len(summary) == 10
    for (fam, cutoff), (rows, n) in summary.items():
        assert n == features[fam]
        assert rows == (train if cutoff == "2017-01-31" else score)
    store = feature_store(spark)
    folder = store.folder("transaction_features", SPINES["churn_train"], family_params(spark, sf001, "churn_train"))
    before = sorted(list_files(spark, folder, ".parquet"))
    ingest_jobs.feature_backfill(spark, sf001).collect()
    assert sorted(list_files(spark, folder, ".parquet")) == before


def test_csv_sources_round_trip(spark, sf001, tmp_path):
    from lapse.sources.schemas import MEMBERS
    from lapse.sources.tables import read_indexed_csv
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{sf001}/members.parquet")
    # Plain CSV has no empty text distinct from a missing one.
    members = raw.withColumn("gender", F.when(F.col("gender") != "", F.col("gender")))
    plain = str(tmp_path / "members.csv")
    members.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(plain)
    back = read_declared(spark, plain, MEMBERS, fmt="csv")
    assert back.exceptAll(members).count() == 0 and members.exceptAll(back).count() == 0
    # A made-up export with a leading unnamed row-index column.
    indexed = str(tmp_path / "indexed.csv")
    members.select(F.monotonically_increasing_id().alias("_c0"), *members.columns).withColumnRenamed(
        "_c0", " ").write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(indexed)
    got = read_indexed_csv(spark, indexed, MEMBERS)
    assert got.columns == ["seq"] + [f.name for f in MEMBERS.fields]
    assert got.drop("seq").exceptAll(members).count() == 0


def test_extract_never_sorts_the_logs(spark, tmp_path):
    logs = spark.range(5000).selectExpr("concat('u', id % 50) as msno", "cast(id as int) as num_25")
    ids = spark.createDataFrame([("u1",), ("u1",), ("u7",), ("absent",)], "msno string")
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = sinks.extract_subset(logs, ids, str(tmp_path / "subset"), 60)
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert spark.read.parquet(str(tmp_path / "subset")).count() == 200
