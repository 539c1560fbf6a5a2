"""The wide per-user feature tables the churn models train and score on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import members as M
from lapse.plans.backfill import store_missing
from lapse.plans.families import SPINES, spine_users, stored_family
from lapse.sources.tables import read_table

# Stored families joined into the main feature table, in column order.
MAIN_FAMILIES = ("transaction_features", "usage_month_features", "transaction_dynamics",
                 "usage_week_features")

# Stored families of the bagged variant's table.
BAGGED_FAMILIES = ("transaction_features", "usage_month_features")

# The profile columns of the cold-start and bagged models: six raw columns (gender coded),
# the nine flags, and the registration and expiry years.
PROFILE_17 = ("city", "bd", "gender", "registered_via", "registration_init_time", "expiration_date",
              *M.FLAG_NAMES, "register_init_year", "expiration_year")

# The six raw profile columns of the bagged variant's cold-start model.
PROFILE_6 = ("city", "bd", "gender", "registered_via", "registration_init_time", "expiration_date")


def feature_table(spark: SparkSession, data_dir: str, spine: str = "churn_train",
                  cutoff: dt.date | None = None, families=MAIN_FAMILIES,
                  profile: tuple[str, ...] | None = None) -> DataFrame:
    """One row per spine user: the stored families (built when absent) joined on ``msno``,
    then the profile features (all 20 by default)."""
    cutoff = cutoff or SPINES[spine]
    store_missing(spark, data_dir, {spine: cutoff}, families)
    out = spine_users(spark, data_dir, spine)
    for fam in families:
        out = out.join(stored_family(spark, data_dir, fam, spine, cutoff), "msno", "left")
    prof = M.member_features(spine_users(spark, data_dir, spine), read_table(spark, data_dir, "members"))
    if profile is not None:
        prof = prof.select("msno", *profile)
    return out.join(prof, "msno", "left")


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in ("msno", "is_churn")]


def with_labels(spark: SparkSession, data_dir: str, table: DataFrame) -> DataFrame:
    """The table joined to each distinct label its user carries in the training list."""
    labels = read_table(spark, data_dir, "churn_train").select("msno", "is_churn").distinct()
    return table.join(labels, "msno").select("msno", F.col("is_churn").cast("int").alias("is_churn"),
                                             *feature_columns(table))


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main model's input: per training user at 2017-01-31, the 54 payment-history, 56
    monthly usage, 32 payment-sequence and 56 weekly usage features and the 20 profile
    features."""
    return feature_table(spark, data_dir, "churn_train")


def scoring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same table for the users to score, at 2017-02-28."""
    return feature_table(spark, data_dir, "churn_score")
