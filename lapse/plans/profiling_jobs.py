"""Profiling jobs: the tables behind the exploratory notebook's prints and plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import parse_int_date
from lapse.operators import profiling as E
from lapse.plans.families import SCORE_CUTOFF
from lapse.sources.tables import read_table

INPUT_TABLES = ("payments", "user_logs", "members", "churn_train", "churn_score")

# HyperLogLog++ relative standard deviation for approximate user counts (about 0.4%).
APPROX_RSD = 0.005


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([E.table_profile(n, _t(spark, data_dir, n)) for n in INPUT_TABLES])


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([E.distinct_keys(n, _t(spark, data_dir, n)) for n in INPUT_TABLES])


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([E.distinct_keys(n, _t(spark, data_dir, n), rsd=APPROX_RSD) for n in INPUT_TABLES])


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.label_balance(_t(spark, data_dir, "churn_train"))


def coverage_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.coverage_by_label(_t(spark, data_dir, "churn_train"), _t(spark, data_dir, "churn_score"),
                               _t(spark, data_dir, "members"))


def member_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of the profile columns, the notebook's age ranges and registration year."""
    bd = F.col("bd")
    columns = [
        ("city", F.col("city"), None),
        ("registered_via", F.col("registered_via"), None),
        ("registration_init_time", F.col("registration_init_time"), None),
        ("registration_init_year", F.year(parse_int_date("registration_init_time")), None),
        ("bd", bd, None),
        ("bd_0_100", bd, bd.between(0, 100)),
        ("bd_10_80", bd, bd.between(10, 80)),
        ("gender", F.col("gender"), None),
    ]
    return E.value_counts(_t(spark, data_dir, "members"), columns)


def payment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of payment methods and event dates over the whole payment file."""
    columns = [("payment_method_id", F.col("payment_method_id"), None),
               ("transaction_date", F.col("transaction_date"), None)]
    return E.value_counts(_t(spark, data_dir, "payments"), columns)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.numeric_summary(_t(spark, data_dir, "members"), ["bd", "city", "registered_via"])


def _profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [("tenure_days", F.datediff(F.lit(SCORE_CUTOFF), parse_int_date("registration_init_time"))),
               ("registered_via", F.col("registered_via")),
               ("city", F.col("city"))]
    return E.labelled_long(_t(spark, data_dir, "members"), _t(spark, data_dir, "churn_train"), columns)


def histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: 20-bin density histograms of tenure, sign-up channel and city."""
    return E.histogram_by_label(_profile_long(spark, data_dir))


def density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: Gaussian kernel density curves of tenure, sign-up channel and city."""
    return E.density_by_label(_profile_long(spark, data_dir))
