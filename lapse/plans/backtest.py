"""Out-of-time test of the main learner: trained on one month, tested on the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import members as M
from lapse.operators import models as ML
from lapse.operators import payments as P
from lapse.operators import selection as FS
from lapse.operators import usage as U
from lapse.plans.model_comparison import early_stopped_scores
from lapse.plans.renewal_labels import renewal_labels
from lapse.session import run_folder
from lapse.sources.tables import read_table

TRAIN_MONTH, TEST_MONTH = dt.date(2016, 12, 31), dt.date(2017, 1, 31)

# Profiles are newer than the cutoffs, so an expiry date may tell who renewed.
REVEALING = ("expiration_date", "expiration_year", "expiration_date_dayofyear", "expiration_date_month", "expiration_date_year")


def features_as_of(spark: SparkSession, data_dir: str, users: DataFrame, cutoff: dt.date) -> DataFrame:
    """The main model's features for any distinct users (column ``msno``) at any cutoff, except those
    that come from the membership expiry of the profile. Later payments and logs change nothing."""
    families = P.transaction_feature_families(cutoff) + P.transaction_dynamics_families(cutoff)
    payments = P.payment_features(users, P.payment_events(read_table(spark, data_dir, "payments"), cutoff), families)
    usage = U.usage_window_stats(users, read_table(spark, data_dir, "user_logs"), cutoff, U.MONTH_WINDOWS + U.WEEK_WINDOWS)
    profile = M.member_features(users, read_table(spark, data_dir, "members")).drop(*REVEALING)
    return payments.join(usage, "msno").join(profile, "msno")


def previous_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user due to renew after 2017-01-31: whether they did, and the score of a model that was
    fitted on the users due a month before. Shows what the learner is worth on a month it has not seen.

    Early stopping watches training-month users only. Where training has one outcome only, every
    score is its share; without training users it is 0.5.
    """
    folder = run_folder(spark, "previous_month_backtest")
    labels = renewal_labels(read_table(spark, data_dir, "payments"), TRAIN_MONTH, TEST_MONTH)
    labels.select("cutoff", "msno", "is_churn").write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")

    def month(cutoff: dt.date) -> DataFrame:
        due = labels.where(F.col("cutoff") == F.lit(cutoff)).drop("cutoff")
        rows = features_as_of(spark, data_dir, due.select("msno"), cutoff).join(due, "msno")
        rows.write.parquet(f"{folder}/{cutoff}")
        return spark.read.parquet(f"{folder}/{cutoff}")

    train, test = month(TRAIN_MONTH), month(TEST_MONTH)
    features = FS.drop_dominated_features(train, [c for c in train.columns if c not in ("msno", "is_churn")])
    scored = early_stopped_scores(ML.feature_vectors(train, features), ML.feature_vectors(test, features), "main")
    return scored.select("msno", "is_churn", "score")
