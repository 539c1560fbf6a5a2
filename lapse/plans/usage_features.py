"""Jobs over the usage logs: listening statistics per training user before the cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.operators import usage as U
from lapse.plans.families import TRAIN_CUTOFF, spine_users, stored_family
from lapse.sources.tables import read_table

# The caller-given windows of usage_window_features: the last quarter and the one before.
QUARTER_WINDOWS = (("q1", 90, 0), ("q2", 180, 90))

# Quantile-sketch accuracy for approximate medians: rank error about 1/1000 of the rows.
APPROX_ACCURACY = 1000


def usage_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month and the month before, stored as a snapshot."""
    return stored_family(spark, data_dir, "usage_month_features")


def usage_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last week and the week before, stored as a snapshot."""
    return stored_family(spark, data_dir, "usage_week_features")


def usage_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two 336-day spans about one and two years back, stored as a snapshot."""
    return stored_family(spark, data_dir, "usage_year_features")


def usage_window_features(spark: SparkSession, data_dir: str, windows=QUARTER_WINDOWS) -> DataFrame:
    """Statistics over caller-given windows (by default the last two quarters)."""
    return U.usage_window_stats(spine_users(spark, data_dir), read_table(spark, data_dir, "user_logs"),
                                TRAIN_CUTOFF, windows)


def approx_usage_month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month windows with sketch medians, for users with very many rows."""
    return U.usage_window_stats(spine_users(spark, data_dir), read_table(spark, data_dir, "user_logs"),
                                TRAIN_CUTOFF, U.MONTH_WINDOWS, approx_accuracy=APPROX_ACCURACY)
