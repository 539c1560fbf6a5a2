"""Sampling jobs over the labelled users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.operators import sampling as R
from lapse.sources.tables import read_table

SEED = 2017


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (msno, is_churn) pairs of the training list."""
    return read_table(spark, data_dir, "churn_train").select("msno", "is_churn").distinct()


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.holdout_split(labelled_pairs(spark, data_dir), 0.2, SEED)


def balanced_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.balanced_bags(labelled_pairs(spark, data_dir), n_bags=10, ratio=2, seed=SEED)


def original_ratio_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.original_ratio_bags(labelled_pairs(spark, data_dir), n_bags=10, seed=SEED)
