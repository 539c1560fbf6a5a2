"""Jobs over the member profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.operators import members as M
from lapse.plans.families import SCORE_CUTOFF, spine_users
from lapse.sources.tables import read_table


def member_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.member_flags(read_table(spark, data_dir, "members"))


def member_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.member_date_parts(read_table(spark, data_dir, "members"))


def encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.encode_gender(read_table(spark, data_dir, "members"))


def member_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from registration to the end of February 2017, the profiling date."""
    return M.member_tenure(read_table(spark, data_dir, "members"), SCORE_CUTOFF)


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 profile features per training user."""
    return M.member_features(spine_users(spark, data_dir), read_table(spark, data_dir, "members"))
