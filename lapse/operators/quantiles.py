"""Exact medians and positions that stay exact when one group holds a large share of all rows.

Spark's ``median`` keeps every distinct value of a group in one aggregation buffer, so a
single huge group with continuous values lands in one task's memory. Here the work is spread
by value instead of by group:

1. rows are counted per (group, value) with map-side partial aggregation;
2. the counts are range-partitioned on (group, value), so a hot group is cut into
   contiguous value ranges across many tasks;
3. each partition's share of a group is summed, and a running total over the (few)
   partitions of each group gives the offset of every partition;
4. a running count inside each partition plus its offset gives every value's global rank
   interval, and a quantile lies between the values at the two ranks around it.

No step holds a whole group in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import shared_dir


def _value_ranks(rows: DataFrame, group_cols: list[str], value: str, partitions: int | None) -> DataFrame:
    """Per group and value the ranks that it holds (``_lo`` to ``_hi``, from 1) and the group's size ``_n``."""
    spark = rows.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (rows.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count("*").alias("_c")))
    shared_dir(spark)
    # The cut is written once, so the offsets and the ranks below read the same partitions.
    ranged = counts.repartitionByRange(partitions, *group_cols, value).withColumn(
        "_pid", F.spark_partition_id()).checkpoint()
    per_part = ranged.groupBy(*group_cols, "_pid").agg(F.sum("_c").alias("_pc"))
    by_group = Window.partitionBy(*group_cols)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*group_cols, "_pid",
                              F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"),
                              F.sum("_pc").over(by_group).alias("_n"))
    local = Window.partitionBy("_pid", *group_cols).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_cum", F.sum("_c").over(local))
            .join(offsets, [*group_cols, "_pid"])
            .withColumn("_hi", F.col("_off") + F.col("_cum"))
            .withColumn("_lo", F.col("_hi") - F.col("_c") + 1))


def split_exact_medians(rows: DataFrame, group_cols: list[str], value: str,
                        partitions: int | None = None, out: str = "median") -> DataFrame:
    """``group_cols`` and the exact median of ``value`` per group (middle pair averaged);
    NULL values are ignored and groups without values are absent."""
    return split_exact_quantiles(rows, group_cols, value, {out: 0.5}, partitions)


def split_exact_quantiles(rows: DataFrame, group_cols: list[str], value: str, quantiles: dict[str, float],
                          partitions: int | None = None) -> DataFrame:
    """``group_cols`` and one column per entry of ``quantiles`` (name to share), each the exact quantile
    of ``value`` per group. A quantile between two ranks is interpolated linearly. NULL values are
    ignored and groups without values are absent."""
    ranked, aggs = _value_ranks(rows, group_cols, value, partitions), []
    wanted = F.lit(False)
    for name, share in quantiles.items():
        place = F.lit(float(share)) * (F.col("_n") - 1) + 1
        lower, upper = F.floor(place), F.ceil(place)
        holds_lower, holds_upper = [(F.col("_lo") <= k) & (k <= F.col("_hi")) for k in (lower, upper)]
        wanted = wanted | holds_lower | holds_upper
        low, high = (F.max(F.when(holds, F.col(value))) for holds in (holds_lower, holds_upper))
        part = F.max(place - lower)
        aggs.append((low * (1 - part) + high * part).cast("double").alias(name))
    return ranked.where(wanted).groupBy(*group_cols).agg(*aggs)


def ordered_positions(rows: DataFrame, group_cols: list[str], order_cols: list[str],
                      partitions: int | None = None, out: str = "pos") -> DataFrame:
    """1-based position of each row within ``group_cols`` in the order of ``order_cols``
    (which must not tie inside a group).

    Rows are range-partitioned on the group and order columns, so a large group spans many
    tasks, and sorted inside each partition, where a group's rows are then contiguous. The
    cut and each row's running id in its partition are written once to the checkpoint
    folder, so every later step, and any recomputation after a lost executor, sees the same
    cut. A row's position is its distance from its group's first id in the partition plus
    the count of the group's rows in earlier partitions (one small row per group and
    partition).
    """
    spark = rows.sparkSession
    shared_dir(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.repartitionByRange(partitions, *group_cols, *order_cols)
              .sortWithinPartitions(*group_cols, *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint())
    per_part = placed.groupBy(*group_cols, "_pid").agg(F.count("*").alias("_pc"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*group_cols, "_pid", "_first",
                              F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"))
    return (placed.join(offsets, [*group_cols, "_pid"])
            .withColumn(out, (F.col("_off") + F.col("_id") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_id", "_first", "_off"))
