"""Streaming jobs over payment records and usage logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.session import run_folder
from lapse.sources.files import is_folder
from lapse.sources.schemas import TABLES
from lapse.sources.tables import table_path
from lapse.streaming import payment_counts as S
from lapse.streaming.monthly_listening import MonthlyListening


def _arriving(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table read as a stream, be it one file or a folder of files."""
    table = table_path(data_dir, name)
    if is_folder(spark, table):
        return S.file_stream(spark, table, TABLES[name])
    return S.file_stream(spark, data_dir, TABLES[name], glob=f"{name}.parquet")


def stream_transaction_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the payment table as a stream until everything available is processed, keeps
    running per-user counts in a table updated in place per user, and returns that table."""
    out_dir = out_dir or run_folder(spark, "stream_transaction_counts")
    query = S.start_running_counts(spark, _arriving(spark, data_dir, "payments"), f"{out_dir}/table", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return S.read_counts(spark, f"{out_dir}/table")


def stream_monthly_listening(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the usage logs as a stream until everything available is processed, keeps every user's
    monthly totals in a table, and returns that table. A later call with the same ``out_dir`` reads
    only the files that arrived since."""
    listening = MonthlyListening(spark, out_dir or run_folder(spark, "stream_monthly_listening"))
    listening.follow(_arriving(spark, data_dir, "user_logs")).awaitTermination()
    return listening.read()
