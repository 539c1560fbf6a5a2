"""Ingestion: raw tables to typed tables, with the checks each load reports.

Each loader reads with the declared schema (failing on a missing or mistyped column), types
the ``yyyyMMdd`` dates, writes the typed table, and returns it read back together with a small
table of check counts (one row per check).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import parse_int_date
from lapse.operators.members import typed_members
from lapse.operators.payments import typed_payments
from lapse.operators.usage import complete_logs

log = logging.getLogger(__name__)


def _impossible(col: str):
    """Rows holding a non-NULL integer that is not a real day."""
    return F.count_if(F.col(col).isNotNull() & parse_int_date(col).isNull())


def _report(spark: SparkSession, table: str, counts: DataFrame, path: str) -> DataFrame:
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check"), F.col(c).cast("long").alias("value"))
        for c in counts.columns])).alias("e")).select("e.*")
    long.write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    for r in report.collect():
        log.info("%s %s: %d", r["table_name"], r["check"], r["value"])
    return report


def ingest_payments(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed payments, one row per source record (``seq``), written to ``out_dir/payments``.

    Checks: raw rows, and impossible event and expiry dates.
    """
    typed = typed_payments(raw).dropDuplicates(["seq"])
    typed.write.mode("overwrite").parquet(f"{out_dir}/payments")
    stored = spark.read.parquet(f"{out_dir}/payments")
    counts = raw.agg(F.count("*").alias("raw_rows"),
                     _impossible("transaction_date").alias("impossible_transaction_date"),
                     _impossible("membership_expire_date").alias("impossible_membership_expire_date"))
    report = _report(spark, "payments", counts, f"{out_dir}/_checks_payments")
    return stored, report


def ingest_user_logs(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Complete usage rows (date typed, metrics DOUBLE), written to ``out_dir/user_logs``.

    Checks: raw rows and rows dropped for a NULL or a date that is not a real day.
    """
    complete_logs(raw).write.mode("overwrite").parquet(f"{out_dir}/user_logs")
    stored = spark.read.parquet(f"{out_dir}/user_logs")
    metrics = [c for c in raw.columns if c not in ("msno", "date")]
    incomplete = F.col("msno").isNull() | parse_int_date("date").isNull()
    for m in metrics:
        incomplete = incomplete | F.col(m).isNull()
    counts = raw.agg(F.count("*").alias("raw_rows"), F.count_if(incomplete).alias("dropped_rows"))
    report = _report(spark, "user_logs", counts, f"{out_dir}/_checks_user_logs")
    return stored, report


def ingest_members(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed member profiles, every row kept, written to ``out_dir/members``.

    Checks: rows, and registration and expiry dates that are not real days.
    """
    typed_members(raw).write.mode("overwrite").parquet(f"{out_dir}/members")
    stored = spark.read.parquet(f"{out_dir}/members")
    counts = raw.agg(F.count("*").alias("rows"),
                     _impossible("registration_init_time").alias("impossible_registration_init_time"),
                     _impossible("expiration_date").alias("impossible_expiration_date"))
    report = _report(spark, "members", counts, f"{out_dir}/_checks_members")
    return stored, report
