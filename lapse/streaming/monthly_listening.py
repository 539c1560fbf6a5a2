"""Each user's listening per month, kept up to date from usage logs arriving as a stream.

Rows may arrive late, in any order and more than once. Of equal rows one counts: a stored table holds
every row that has counted, without a watermark, so none is dropped for lateness. It is sorted by date, and
a batch is compared only with the months that it has rows of. What is new is added to the totals, so a batch
costs about as much as it brings. Days are kept as the bits of one number per month, which repeated days
don't change, and seconds are added as decimals, whose sum is the same in any order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapse.functions.dates import parse_int_date
from lapse.operators.usage import row_fault
from lapse.sources.schemas import USER_LOGS
from lapse.streaming.change_table import ChangeTable

TOTALS = "msno string, month date, days long, plays long, full_plays long, total_secs decimal(38,12)"

PLAYS = ("num_25", "num_50", "num_75", "num_985", "num_100")


def monthly_totals(rows: DataFrame) -> DataFrame:
    """``TOTALS`` of distinct log rows with real dates, with the days of a month as bits."""
    plays = sum(F.col(c).cast("long") for c in PLAYS)
    totals = rows.groupBy("msno", F.expr("date div 100").alias("month")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("date") % 100 - 1)).cast("long").alias("days"),
        F.sum(plays).alias("plays"), F.sum(F.col("num_100").cast("long")).alias("full_plays"),
        F.sum(F.col("total_secs").cast("decimal(20,12)")).cast("decimal(38,12)").alias("total_secs"))
    return totals.withColumn("month", parse_int_date(100 * F.col("month") + 1))


class MonthlyListening:
    """The totals in ``folder``, with the rows behind them and how far the stream was read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.progress = f"{folder}/progress"
        self.counted = ChangeTable(spark, f"{folder}/counted", USER_LOGS, USER_LOGS.names, sums={}, order=("date",))
        sums = {"days": F.bit_or("days"), **{c: F.sum(c) for c in ("plays", "full_plays", "total_secs")}}
        self.totals = ChangeTable(spark, f"{folder}/totals", TOTALS, ["msno", "month"], sums=sums)

    def add(self, logs: DataFrame, batch: int) -> None:
        """Takes in a batch of log rows; one that was stopped halfway may be delivered again."""
        rows = logs.where(row_fault(logs).isNull())
        # Nearly all rows differ, so looking for equal ones before they are dealt out only costs memory.
        distinct = rows.repartition("msno", "date").distinct()
        if self.counted.runs():
            months = [m for m, in rows.select(F.expr("date div 100")).distinct().collect()]
            same_months = reduce(or_, [F.col("date").between(100 * m, 100 * m + 99) for m in months], F.lit(False))
            fresh = distinct.join(self.counted.read().where(same_months), rows.columns, "left_anti")
        else:
            fresh = distinct
        self.counted.apply(fresh, batch)
        self.totals.apply(monthly_totals(self.counted.brought(batch)), batch)

    def follow(self, logs: DataFrame) -> StreamingQuery:
        """Starts the query that takes in what a stream of log rows has available."""
        writer = logs.writeStream.option("checkpointLocation", self.progress).foreachBatch(self.add)
        return writer.trigger(availableNow=True).start()

    def read(self) -> DataFrame:
        """(msno, month, days, plays, full_plays, total_secs) of the rows that can be true, each once."""
        return (self.totals.read().withColumn("days", F.bit_count("days").cast("long"))
                .withColumn("total_secs", F.col("total_secs").cast("double")))
