"""Drill-down jobs over the whole payment history (no cutoff)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import history as H
from lapse.session import run_folder
from lapse.sources.tables import read_table

# The drill-down's activity threshold: last payment event on or after the end of June 2016.
ACTIVE_THRESHOLD = dt.date(2016, 6, 30)

# Rows shown by the sorted drill-down.
HEAD_ROWS = 30_000


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def active_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories of users who ever cancelled and were still active on or after mid 2016."""
    return H.active_since(_payments(spark, data_dir), ACTIVE_THRESHOLD)


def max_date_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last event date per user who ever cancelled, and whether it is after mid 2016."""
    return H.max_date_per_user(_payments(spark, data_dir), ACTIVE_THRESHOLD)


def max_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-wise maxima per event date."""
    return H.max_by_date(_payments(spark, data_dir))


def sorted_history_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of the sorted history of users who ever cancelled."""
    cancelled, _ = H.split_ever_cancelled(_payments(spark, data_dir))
    return H.head_rows(cancelled, HEAD_ROWS)


def user_payment_history(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """One user's whole history in order; by default the greatest id on the scoring list."""
    if user is None:
        users = read_table(spark, data_dir, "churn_score").agg(F.max("msno").alias("msno"))
    else:
        users = spark.createDataFrame([(user,)], "msno string")
    return H.user_history(_payments(spark, data_dir), users)


def cancel_history_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the sorted histories of users who ever cancelled and of all others, and returns
    per group the users and rows exported (counted from the written files)."""
    out_dir = out_dir or run_folder(spark, "cancel_history_export")
    cancelled, never = H.split_ever_cancelled(_payments(spark, data_dir))
    parts = []
    for group, rows in (("cancelled", cancelled), ("never", never)):
        path = f"{out_dir}/{group}"
        H.sort_history(rows).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        parts.append(written.agg(F.count_distinct("msno").alias("users"), F.count("*").alias("rows"))
                     .select(F.lit(group).alias("group"), "users", "rows"))
    return parts[0].unionByName(parts[1])
