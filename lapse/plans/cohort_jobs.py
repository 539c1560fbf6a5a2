"""Jobs on user lists: cohorts, membership filters and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import cohorts as C
from lapse.plans.families import TRAIN_CUTOFF
from lapse.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def training_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts of the training users, with payments counted up to the training cutoff."""
    return C.assign_cohorts(_t(spark, data_dir, "churn_train").select("msno").distinct(),
                            _t(spark, data_dir, "payments"), _t(spark, data_dir, "members"), TRAIN_CUTOFF)


def scoring_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts of the users to score, with payments at any date."""
    return C.assign_cohorts(_t(spark, data_dir, "churn_score").select("msno").distinct(),
                            _t(spark, data_dir, "payments"), _t(spark, data_dir, "members"), None)


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """history / profile_only / unknown for every training and every scoring user."""
    train = training_cohorts(spark, data_dir).select(F.lit("train").alias("spine"), "msno", "cohort")
    score = scoring_cohorts(spark, data_dir).select(F.lit("score").alias("spine"), "msno", "cohort")
    return train.unionByName(score)


def keep_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows of users on the scoring list."""
    return C.keep_entities(_t(spark, data_dir, "payments"), _t(spark, data_dir, "churn_score"))


def drop_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of users without a payment up to the training cutoff."""
    paid = C.payment_users(_t(spark, data_dir, "payments"), TRAIN_CUTOFF)
    return C.drop_entities(_t(spark, data_dir, "churn_train"), paid)


def cohort_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, churners and churn share per training cohort."""
    return C.cohort_churn_rates(_t(spark, data_dir, "churn_train"), training_cohorts(spark, data_dir))


def spine_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users the training and scoring lists share and cover together."""
    return C.key_overlap(_t(spark, data_dir, "churn_train"), _t(spark, data_dir, "churn_score"))
