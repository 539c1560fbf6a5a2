"""Jobs over the payment history: per-user features as of the training cutoff.

Each job takes a session and the folder holding the input tables, and returns a DataFrame.
The spine is the distinct users of ``churn_train``; every spine user gets exactly one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import payments as P
from lapse.plans.families import TRAIN_CUTOFF, spine_users, stored_family
from lapse.sources.tables import read_table


def _family_job(spark: SparkSession, data_dir: str, families, spine: str = "churn_train",
                cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    events = P.payment_events(read_table(spark, data_dir, "payments"), cutoff)
    return P.payment_features(spine_users(spark, data_dir, spine), events, families)


def as_of_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows known at the training cutoff, dates typed, repeats kept."""
    return P.payments_as_of(read_table(spark, data_dir, "payments"), TRAIN_CUTOFF)


def payment_month_boundary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment record: is its event / expiry date the first or last day of the month."""
    return P.month_boundary_flags(read_table(spark, data_dir, "payments"))


def transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.transaction_counts()])


def plan_days_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.plan_days_stats()])


def field_max_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.field_max_and_mode(with_mode=True)])


def first_transaction_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.first_transaction_age(TRAIN_CUTOFF)])


def conditional_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.conditional_recency(TRAIN_CUTOFF)])


def month_boundary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.month_boundary_counts()])


def transaction_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.transaction_shares()])


def first_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.first_and_latest()])


def recent_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.recent_change_flags()])


def latest_date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.latest_date_flags(TRAIN_CUTOFF)])


def price_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.price_agreement()])


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.change_counts()])


def date_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_job(spark, data_dir, [P.date_gap_stats()])


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 54 payment-history features of the training users, stored as a snapshot."""
    return stored_family(spark, data_dir, "transaction_features")


def transaction_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 payment-sequence features of the training users, stored as a snapshot."""
    return stored_family(spark, data_dir, "transaction_dynamics")


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored transaction features of the training users with their cutoff."""
    rows = stored_family(spark, data_dir, "transaction_features")
    return rows.withColumn("cutoff", F.lit(TRAIN_CUTOFF))
