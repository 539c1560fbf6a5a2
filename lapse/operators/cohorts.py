"""Key-membership joins and the history / profile-only / unknown cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.dates import as_date, date_key, parse_int_date

KEY = "msno"

HISTORY, PROFILE_ONLY, UNKNOWN = "history", "profile_only", "unknown"


def keep_entities(df: DataFrame, ids: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``ids``; each row once however often it matches."""
    return df.join(ids.select(key), key, "left_semi")


def drop_entities(df: DataFrame, ids: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``ids``."""
    return df.join(ids.select(key), key, "left_anti")


def payment_users(payments: DataFrame, cutoff=None) -> DataFrame:
    """Distinct users with a payment row, dated on or before ``cutoff`` when one is given.

    ``payments`` holds raw ``yyyyMMdd`` dates; the integer bound reaches the Parquet scan.
    """
    rows = payments
    if cutoff is not None:
        t = as_date(cutoff)
        rows = rows.where(F.col("transaction_date") <= date_key(t)).where(
            parse_int_date("transaction_date") <= F.lit(t))
    return rows.select(KEY).distinct()


def assign_cohorts(spine: DataFrame, payments: DataFrame, members: DataFrame, cutoff=None) -> DataFrame:
    """``cohort`` per spine user: ``history`` with a payment (up to ``cutoff`` if given),
    else ``profile_only`` with a member profile, else ``unknown``."""
    hist = payment_users(payments, cutoff).withColumn("_history", F.lit(True))
    prof = members.select(KEY).distinct().withColumn("_profile", F.lit(True))
    joined = spine.select(KEY).join(hist, KEY, "left").join(prof, KEY, "left")
    cohort = (F.when(F.col("_history"), F.lit(HISTORY))
              .when(F.col("_profile"), F.lit(PROFILE_ONLY))
              .otherwise(F.lit(UNKNOWN)))
    return joined.select(KEY, cohort.alias("cohort"))


def cohort_churn_rates(labels: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per cohort: distinct users, distinct users with some label 1, and the churn share."""
    per_user = labels.groupBy(KEY).agg(F.max(F.col("is_churn") == 1).alias("churned"))
    rows = per_user.join(cohorts, KEY)
    out = rows.groupBy("cohort").agg(F.count("*").alias("users"),
                                     F.count_if("churned").alias("churners"))
    return out.select("cohort", "users", "churners",
                      F.try_divide(F.col("churners").cast("double"), F.col("users")).alias("churn_share"))


def key_overlap(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    """Sizes of two key sets, their intersection and their union, in one full outer join."""
    left = a.select(key).distinct().withColumn("_a", F.lit(1))
    right = b.select(key).distinct().withColumn("_b", F.lit(1))
    both = left.join(right, key, "full_outer")
    return both.agg(F.count("_a").alias("train_users"), F.count("_b").alias("score_users"),
                    F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("both"),
                    F.count("*").alias("either"))
