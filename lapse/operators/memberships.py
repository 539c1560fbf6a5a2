"""Continuous membership periods from payment records, and how long memberships last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.dates import parse_int_date
from lapse.session import shared_dir

# A record later than this after the expiry before it belongs to a new period.
GRACE_DAYS = 30

_NO_EXPIRY = dt.date(1970, 1, 1)


def _events(payments: DataFrame) -> DataFrame:
    """Each record once, with its date and the expiry that it leads to: the stated one, or where that
    is missing or no real date, the end of the paid plan (for a cancellation the day itself)."""
    stated = parse_int_date("membership_expire_date")
    plan_days = F.when(F.col("is_cancel") == 1, 0).otherwise(F.col("payment_plan_days"))
    return (payments.dropDuplicates(["seq"]).withColumn("day", parse_int_date("transaction_date"))
            .select("msno", "seq", "day", "is_cancel", "actual_amount_paid",
                    F.when(stated != F.lit(_NO_EXPIRY), stated).otherwise(F.date_add("day", plan_days)).alias("expires")))


def membership_periods(payments: DataFrame, grace_days: int = GRACE_DAYS, partitions: int | None = None) -> DataFrame:
    """(msno, period, starts, ends, payments, cancellations, paid): a user's records in order, cut
    wherever one follows more than ``grace_days`` after the expiry of the record before it.

    Periods without a payment are left out, the others numbered from 1. Records are range-partitioned
    by user and time, so that a user with very many of them is spread over tasks: periods are
    counted inside each stretch of a user's records, and one row per stretch tells where the next begins.
    """
    shared_dir(payments.sparkSession)
    partitions = partitions or int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that the records and the stretches' summaries see the same cut.
    events = (_events(payments).repartitionByRange(partitions, "msno", "day", "seq")
              .withColumn("stretch", F.spark_partition_id()).checkpoint())
    order = F.struct("day", "seq")
    inside = Window.partitionBy("msno", "stretch").orderBy("day", "seq")

    def opens(before: str, day: str = "day"):
        return (F.col(day) > F.date_add(before, grace_days)).cast("int")

    counted = (events.withColumn("before", F.lag("expires").over(inside))
               .withColumn("opened", F.sum(F.coalesce(opens("before"), F.lit(0))).over(inside)))
    stretches = counted.groupBy("msno", "stretch").agg(
        F.min("day").alias("first_day"), F.max_by("expires", order).alias("last_expiry"), F.max("opened").alias("inner"))
    along = Window.partitionBy("msno").orderBy("stretch")
    # The first record of a stretch opens a period too, unless it continues the stretch before.
    starts = (stretches.withColumn("last_expiry", F.lag("last_expiry").over(along))
              .withColumn("first", F.coalesce(opens("last_expiry", "first_day"), F.lit(1)))
              .select("msno", "stretch", (F.sum(F.col("first") + F.col("inner")).over(along) - F.col("inner")).alias("base")))

    payment = F.col("is_cancel") == 0
    periods = (counted.join(starts, ["msno", "stretch"]).groupBy("msno", (F.col("base") + F.col("opened")).alias("place"))
               .agg(F.min(F.when(payment, F.col("day"))).alias("starts"), F.max_by("expires", order).alias("ends"),
                    F.count_if(payment).alias("payments"), F.count_if(F.col("is_cancel") == 1).alias("cancellations"),
                    F.sum(F.when(payment, F.coalesce("actual_amount_paid", F.lit(0))).otherwise(0)).alias("paid")))
    number = F.row_number().over(Window.partitionBy("msno").orderBy("place"))
    return periods.where("payments > 0").select("msno", number.alias("period"), "starts", F.greatest("starts", "ends").alias("ends"),
                                                "payments", "cancellations", "paid")


def retention(periods: DataFrame, last_day: dt.date | None, grace_days: int = GRACE_DAYS) -> DataFrame:
    """(start_month, months, memberships, retained, share): of the memberships begun in a month, how
    many still ran so many months after their start.

    ``last_day`` is the last day that payments are known of. A membership is counted after so many
    months only if its late renewals are known as well. Memberships of equal dates are counted
    before the months are spread out, so that part grows with the days covered, not with the users.
    """
    alike = periods.groupBy("starts", "ends").agg(F.count("*").alias("n"))
    last = F.lit(last_day).cast("date")
    reach = F.greatest(F.months_between(last, "starts").cast("int") + 1, F.lit(1))
    marks = (alike.where(last.isNotNull()).withColumn("months", F.explode(F.sequence(F.lit(1), reach)))
             .withColumn("mark", F.add_months("starts", F.col("months"))).where(F.date_add("mark", grace_days) <= last))
    counts = marks.groupBy(F.trunc("starts", "month").alias("start_month"), "months").agg(
        F.sum("n").alias("memberships"), F.sum(F.when(F.col("ends") >= F.col("mark"), F.col("n")).otherwise(0)).alias("retained"))
    return counts.withColumn("share", F.col("retained") / F.col("memberships"))
