"""Jobs that load, extract, lay out and backfill tables under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.plans.families import SPINES
from lapse.plans.backfill import backfill_families
from lapse.session import run_folder
from lapse.sources import ingest, sinks
from lapse.sources.sinks import EXACT_CSV, read_exact_csv
from lapse.sources.tables import read_table

# Rows per written file when extracting usage logs; full-size extracts use 150,000,000.
EXTRACT_MAX_ROWS = 100_000

# User-disjoint parts of the payment table.
PAYMENT_PARTS = 10


def ingest_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed payments, each source record once."""
    out_dir = out_dir or run_folder(spark, "ingest")
    stored, _ = ingest.ingest_payments(spark, read_table(spark, data_dir, "payments"), out_dir)
    return stored


def ingest_user_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed usage logs without incomplete rows."""
    out_dir = out_dir or run_folder(spark, "ingest")
    stored, _ = ingest.ingest_user_logs(spark, read_table(spark, data_dir, "user_logs"), out_dir)
    return stored


def ingest_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed member profiles."""
    out_dir = out_dir or run_folder(spark, "ingest")
    stored, _ = ingest.ingest_members(spark, read_table(spark, data_dir, "members"), out_dir)
    return stored


def extract_user_subset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_rows: int = EXTRACT_MAX_ROWS) -> DataFrame:
    """Usage logs of the users on either list, in files of at most ``max_rows`` rows."""
    path = out_dir or run_folder(spark, "user_logs_subset")
    ids = read_table(spark, data_dir, "churn_train").select("msno").unionByName(
        read_table(spark, data_dir, "churn_score").select("msno"))
    sinks.extract_subset(read_table(spark, data_dir, "user_logs"), ids, path, max_rows)
    return spark.read.parquet(path)


def partition_payments_by_user(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               parts: int = PAYMENT_PARTS) -> DataFrame:
    """Payments stored in user-disjoint parts; returns the stored table with its ``part``."""
    path = out_dir or run_folder(spark, "payments_by_user")
    payments = read_table(spark, data_dir, "payments")
    sinks.partition_by_entity(payments, path, parts)
    if payments.isEmpty():  # no part was written, so there is no schema to find
        return payments.withColumn("part", F.lit(0)).where(F.lit(False))
    return read_payment_part(spark, path)


def read_payment_part(spark: SparkSession, path: str, part: int | None = None) -> DataFrame:
    """The stored parts, or one of them; a part filter reads only that part's folder."""
    df = spark.read.parquet(path)
    return df if part is None else df.where(F.col("part") == part)


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores the five feature families for both spines at their cutoffs."""
    return backfill_families(spark, data_dir, SPINES)


def scoring_payment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the payments of the users to score as headed CSV, the record number first, and
    returns the files read back with their declared types."""
    payments = read_table(spark, data_dir, "payments")
    listed = read_table(spark, data_dir, "churn_score").select("msno").distinct()
    rows = payments.join(listed, "msno", "left_semi").select("seq", *[c for c in payments.columns if c != "seq"])
    path = run_folder(spark, "scoring_payment_extract")
    rows.write.options(**EXACT_CSV).csv(path)
    return read_exact_csv(spark, path, rows.schema)
