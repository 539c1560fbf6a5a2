"""How the users to score differ from those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.drift import distribution_gaps
from lapse.plans.backfill import store_missing
from lapse.plans.families import SPINES
from lapse.plans.feature_table import MAIN_FAMILIES, feature_columns, feature_table


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature of the main model: the share of users without a value in training and in
    scoring, and the largest gap between the two distributions. Look at features with a large
    distance before trusting new scores.

    A feature without any user on either side has a row of NULLs."""
    store_missing(spark, data_dir, SPINES, MAIN_FAMILIES)
    train, score = (feature_table(spark, data_dir, spine) for spine in ("churn_train", "churn_score"))
    features = feature_columns(train)
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    gaps = distribution_gaps(train, score, features)
    return names.join(gaps, "feature", "left").select("feature", F.col("before_null_share").alias("train_null_share"),
                                                      F.col("now_null_share").alias("score_null_share"), "distance")
