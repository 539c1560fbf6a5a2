"""Churn labels for every month, from the payments alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.functions.dates import parse_int_date
from lapse.session import run_folder
from lapse.sources.tables import read_table

FIRST_CUTOFF, LAST_CUTOFF = dt.date(2015, 1, 31), dt.date(2017, 1, 31)
GRACE_DAYS = 30


def renewal_labels(payments: DataFrame, first: dt.date = FIRST_CUTOFF, last: dt.date = LAST_CUTOFF) -> DataFrame:
    """(cutoff, msno, expires, is_churn): users whose membership, as known at a month's end, runs
    out in the month after, and whether they fail to renew it within 30 days.

    An expiry belongs to one cutoff only, the end of the month before it. Of a user's records in one
    month only the last can be what is known at a month's end, so the others go first; what is left
    of a user with very many payments is one row per month, and one per day with a payment.
    """
    events = payments.dropDuplicates(["seq"]).select(
        "msno", "seq", "is_cancel", parse_int_date("transaction_date").alias("day"),
        parse_int_date("membership_expire_date").alias("expires"))
    monthly = (events.where("expires is not null").groupBy("msno", F.last_day("day").alias("month"))
               .agg(F.max_by("expires", F.struct("day", "seq")).alias("expires")))
    replaced = F.lead("month").over(Window.partitionBy("msno").orderBy("month"))
    known = (monthly.withColumn("replaced", replaced).withColumn("cutoff", F.last_day(F.add_months("expires", -1)))
             .where((F.col("month") <= F.col("cutoff")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("cutoff"))))
             .where(F.col("cutoff").between(F.lit(first), F.lit(last))))
    renewals = events.where("is_cancel = 0").select(F.col("msno").alias("payer"), F.col("day").alias("paid")).distinct()
    renewed = ((F.col("payer") == F.col("msno")) & (F.col("paid") > F.col("cutoff"))
               & (F.col("paid") <= F.date_add("expires", GRACE_DAYS)))
    kept = known.join(renewals, renewed, "left_semi").select("cutoff", "msno", F.lit(0).alias("renewed"))
    return (known.join(kept, ["cutoff", "msno"], "left")
            .select("cutoff", "msno", "expires", F.when(F.col("renewed").isNull(), 1).otherwise(0).alias("is_churn")))


def monthly_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for 25 month ends, stored as a table partitioned by cutoff, so that models can train
    on more than one month."""
    path = run_folder(spark, "monthly_churn_labels")
    labels = renewal_labels(read_table(spark, data_dir, "payments"))
    # A large month is written by several tasks, a small one by one.
    labels.hint("rebalance", F.col("cutoff")).write.partitionBy("cutoff").parquet(path)
    return spark.read.schema(labels.schema).parquet(path).select("cutoff", "msno", "expires", "is_churn")
