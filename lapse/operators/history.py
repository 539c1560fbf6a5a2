"""Drill-downs into payment histories: who ever cancelled, sorted exports, one user's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.dates import as_date, date_key, parse_int_date
from lapse.operators.payments import PAYMENT_COLUMNS, typed_payments
from lapse.operators.quantiles import ordered_positions

KEY = "msno"
EXPORT_ORDER = ("msno", "transaction_date", "seq")


def cancelling_users(payments: DataFrame) -> DataFrame:
    """Users with at least one cancellation at any date (NULL is not a cancellation)."""
    return payments.where(F.col("is_cancel") == 1).select(KEY).distinct()


def split_ever_cancelled(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole history of users who ever cancelled, and of all other users."""
    cancelled = cancelling_users(payments)
    return (payments.join(cancelled, KEY, "left_semi"),
            payments.join(cancelled, KEY, "left_anti"))


def sort_history(payments: DataFrame) -> DataFrame:
    """Ascending by user (byte order), event date and record number."""
    return payments.orderBy(*EXPORT_ORDER)


def head_rows(payments: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in export order with their 1-based position.

    Each task keeps only its own ``n`` smallest rows before the merge, so memory is bounded
    by ``n`` whatever the table size.
    """
    top = payments.orderBy(*EXPORT_ORDER).limit(n)
    w = Window.orderBy(*EXPORT_ORDER)
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *PAYMENT_COLUMNS)


def last_event_dates(payments: DataFrame) -> DataFrame:
    """Per user: greatest event date (DATE) and whether the user ever cancelled."""
    return payments.groupBy(KEY).agg(
        parse_int_date(F.max("transaction_date")).alias("last_transaction_date"),
        F.max(F.col("is_cancel") == 1).alias("ever_cancelled"))


def max_date_per_user(payments: DataFrame, threshold) -> DataFrame:
    """Per user who ever cancelled: last event date and whether it is on or after ``threshold``."""
    t = as_date(threshold)
    per_user = last_event_dates(payments).where(F.col("ever_cancelled"))
    return per_user.select(KEY, "last_transaction_date",
                           F.when(F.col("last_transaction_date") >= F.lit(t), 1).otherwise(0)
                           .alias("active_late"))


def active_since(payments: DataFrame, threshold) -> DataFrame:
    """All rows of users who ever cancelled and whose last event is on or after ``threshold``."""
    key = date_key(threshold)
    users = (payments.groupBy(KEY)
             .agg(F.max("transaction_date").alias("last"), F.max(F.col("is_cancel") == 1).alias("cancelled"))
             .where(F.col("cancelled") & (F.col("last") >= key)))
    return payments.join(users.select(KEY), KEY, "left_semi")


def max_by_date(payments: DataFrame) -> DataFrame:
    """Column-wise maximum of every payment column per event date (each column on its own)."""
    typed = typed_payments(payments)
    others = [c for c in PAYMENT_COLUMNS if c != "transaction_date"]
    return typed.groupBy("transaction_date").agg(*[F.max(c).alias(c) for c in others])


def user_history(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Every record of the given users once, dates typed, numbered in event order per user.

    Positions come from ``ordered_positions``, so even a user with a large share of all
    payments is numbered across many tasks.
    """
    rows = typed_payments(payments.join(users.select(KEY), KEY, "left_semi")).dropDuplicates(["seq"])
    numbered = ordered_positions(rows, [KEY], ["transaction_date", "seq"])
    return numbered.select("pos", *PAYMENT_COLUMNS)
