"""How far the values of many columns differ between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import shared_dir


def distribution_gaps(before: DataFrame, now: DataFrame, features: list[str], partitions: int | None = None) -> DataFrame:
    """Per feature: the share of NULLs on each side, and the largest difference between the two
    cumulative distributions of its other values (the two-sample Kolmogorov-Smirnov distance).

    Returns feature, before_null_share, now_null_share (NULL for a side without rows) and distance (NULL
    when a side has no value). Values are counted once per feature and value, then cut into
    ranges of (feature, value), so neither a feature nor a frequent value is held by one task; running
    counts inside each range start from the counts of the ranges before it.
    """
    shared_dir(before.sparkSession)
    partitions = partitions or int(before.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = ("before", "now")

    def cells(rows: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        own = [F.lit(int(side == s)).cast("long").alias(s) for s in sides]
        return rows.select(F.explode(pairs).alias("cell"), *own).select("cell.feature", "cell.value", *sides)

    counts = (cells(before, "before").unionByName(cells(now, "now")).groupBy("feature", "value")
              .agg(*[F.sum(s).alias(s) for s in sides]))
    # Written once, so that the offsets and the running counts below see the same ranges.
    ranged = counts.repartitionByRange(partitions, "feature", "value").withColumn("_range", F.spark_partition_id()).checkpoint()

    known = F.col("value").isNotNull()
    earlier = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = ranged.groupBy("feature", "_range").agg(*[F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"_{s}") for s in sides],
                                                     *[F.sum(F.when(~known, F.col(s)).otherwise(0)).alias(f"_null_{s}") for s in sides])
    offsets = ranges.select("feature", "_range", *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"_offset_{s}") for s in sides],
                            *[F.sum(f"_{s}").over(whole).alias(f"_all_{s}") for s in sides],
                            *[F.sum(f"_null_{s}").over(whole).alias(f"_null_{s}") for s in sides])
    along = Window.partitionBy("_range", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranged.withColumns({f"_{s}": F.sum(F.when(known, F.col(s)).otherwise(0)).over(along) for s in sides})
    share = {s: F.try_divide(F.col(f"_offset_{s}") + F.col(f"_{s}"), F.col(f"_all_{s}")) for s in sides}
    placed = reached.join(offsets, ["feature", "_range"])
    return placed.groupBy("feature").agg(
        *[F.try_divide(F.max(f"_null_{s}"), F.max(F.col(f"_null_{s}") + F.col(f"_all_{s}"))).alias(f"{s}_null_share") for s in sides],
        F.max(F.when(known, F.abs(share["before"] - share["now"]))).alias("distance"))
