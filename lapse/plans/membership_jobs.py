"""Jobs on memberships: their periods, how many last, and whether churn labels fit the payments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import parse_int_date
from lapse.operators import memberships as M
from lapse.plans.renewal_labels import LAST_CUTOFF, renewal_labels
from lapse.session import run_folder
from lapse.sources.tables import read_table

log = logging.getLogger(__name__)


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = run_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's continuous membership periods, stored as a table: the basis for questions of
    retention, win-back and revenue."""
    return _stored(spark, M.membership_periods(read_table(spark, data_dir, "payments")), "membership_periods")


def retention_by_start_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month in which memberships began, the share still running one, two and more months later."""
    last_day = read_table(spark, data_dir, "payments").agg(F.max(parse_int_date("transaction_date"))).first()[0]
    return M.retention(membership_periods(spark, data_dir), last_day)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets every training user's churn label beside what the payments say about the renewal, and
    logs the number of users per verdict.

    ``conflicting`` users are listed with both labels; ``not_due`` ones had no membership running out
    in the month after the cutoff, so payments can't judge them; of the others the label ``agrees`` or
    ``contradicts``.
    """
    listed = read_table(spark, data_dir, "churn_train").groupBy("msno").agg(F.min("is_churn").alias("low"), F.max("is_churn").alias("high"))
    known = (renewal_labels(read_table(spark, data_dir, "payments"), LAST_CUTOFF, LAST_CUTOFF)
             .select("msno", "expires", F.col("is_churn").alias("paid_churn")))
    label = F.when(F.col("low") == F.col("high"), F.col("low"))
    verdict = (F.when(F.col("is_churn").isNull(), "conflicting").when(F.col("paid_churn").isNull(), "not_due")
               .when(F.col("is_churn") == F.col("paid_churn"), "agrees").otherwise("contradicts"))
    audit = listed.join(known, "msno", "left").select("msno", label.alias("is_churn"), "expires", "paid_churn").withColumn("verdict", verdict)
    rows = _stored(spark, audit, "label_audit")
    for name, n in rows.groupBy("verdict").count().collect():
        log.info("labels of %d users: %s", n, name)
    return rows
