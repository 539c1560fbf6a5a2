"""Profiles of the input tables: shapes, label balance, value frequencies, summaries and
per-class distributions. Each returns the table behind a printed or plotted output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "msno"


def table_profile(name: str, df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows, number of columns, distinct keys and whether the key is unique."""
    return df.agg(F.count("*").alias("rows"), F.count_distinct(key).alias("distinct_msno")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"),
        "distinct_msno", (F.col("rows") == F.col("distinct_msno")).alias("msno_unique"))


def distinct_keys(name: str, df: DataFrame, key: str = KEY, rsd: float | None = None) -> DataFrame:
    """Distinct keys and rows of one table; with ``rsd`` the key count is a HyperLogLog++
    estimate with that relative standard deviation, whose state stays fixed in size."""
    users = F.count_distinct(key) if rsd is None else F.approx_count_distinct(key, rsd)
    return df.agg(users.alias("users"), F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), "users", "rows")


def label_balance(labels: DataFrame, label: str = "is_churn") -> DataFrame:
    """Rows and share of all rows per label value."""
    counts = labels.groupBy(label).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))


def coverage_by_label(labels: DataFrame, scoring: DataFrame, members: DataFrame,
                      label: str = "is_churn") -> DataFrame:
    """Per label: labelled rows, how many of them are on the scoring list, and how many
    profiles belong to a user with that label."""
    in_score = scoring.select(KEY).distinct().withColumn("_in_score", F.lit(True))
    rows = (labels.join(in_score, KEY, "left").groupBy(label)
            .agg(F.count("*").alias("rows"), F.count_if(F.col("_in_score")).alias("rows_in_score")))
    profiles = (members.select(KEY).join(labels.select(KEY, label).distinct(), KEY)
                .groupBy(label).agg(F.count("*").alias("members_rows")))
    return (rows.join(profiles, label, "left")
            .select(label, "rows", "rows_in_score",
                    F.coalesce("members_rows", F.lit(0)).alias("members_rows")))


def value_counts(df: DataFrame, columns: list[tuple[str, Column, Column | None]],
                 null_text: str = "nan") -> DataFrame:
    """Frequency of each value of each named expression, values as text, NULL as ``null_text``.

    Each entry is ``(column_name, expression, keep)``; a row counts for that column only where
    ``keep`` holds (``None`` keeps every row). The rows are unpivoted into
    ``(column_name, value)`` pairs and counted with map-side partial aggregation, so only
    distinct pairs are shuffled.
    """
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.coalesce(expr.cast("string"), F.lit(null_text)).alias("value"),
                 (F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))).alias("keep"))
        for name, expr, keep in columns])
    pairs = df.select(F.explode(entries).alias("e")).where(F.col("e.keep"))
    return pairs.groupBy(F.col("e.column_name").alias("column_name"),
                         F.col("e.value").alias("value")).agg(F.count("*").alias("count"))


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-NULL count, mean, sample deviation, min, exact quartiles and max.

    Quartiles interpolate linearly at position ``q * (n - 1)`` of the sorted values.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("e")).select("e.column_name", "e.v")
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), q.alias("q"), F.max("v").alias("max"))
    return out.select("column_name", "n", "mean", "stddev", "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
                      "max")


def labelled_long(members: DataFrame, labels: DataFrame, columns: list[tuple[str, Column]],
                  label: str = "is_churn") -> DataFrame:
    """``(column_name, is_churn, value)`` for each profile and each label its user carries."""
    classes = labels.select(KEY, label).distinct()
    rows = members.join(classes, KEY)
    return rows.select(label, F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), e.cast("double").alias("value")) for n, e in columns
    ])).alias("e")).select("e.column_name", label, "e.value").where(F.col("value").isNotNull())


def histogram_by_label(long: DataFrame, bins: int = 20, label: str = "is_churn") -> DataFrame:
    """Density histograms per column and class over shared equal-width bins.

    The bins span each column's minimum to maximum over both classes; the last bin includes
    its upper end. A constant column has one bin with NULL density. The bin edges are one row
    per column, broadcast to the rows.
    """
    edges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    edges = edges.select("column_name", "lo", ((F.col("hi") - F.col("lo")) / bins).alias("width"))
    n = long.groupBy("column_name", label).agg(F.count("*").alias("n"))
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins)))
    binned = long.join(F.broadcast(edges), "column_name").select("column_name", label, b.alias("bin"),
                                                                 "lo", "width")
    counts = binned.groupBy("column_name", label, "bin", "lo", "width").agg(F.count("*").alias("count"))
    out = counts.join(n, ["column_name", label])
    dens = F.when(F.col("width") > 0, F.col("count") / (F.col("n") * F.col("width")))
    return out.select("column_name", label, "bin",
                      (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                      "count", dens.alias("density"))


def density_by_label(long: DataFrame, grid_points: int = 64, label: str = "is_churn") -> DataFrame:
    """Gaussian kernel density per column and class on an even grid over each column's range.

    The bandwidth follows Scott's rule (``n ** -0.2`` times the sample deviation). Values are
    first counted per distinct value, then each distinct value spreads its weight over the
    grid, so the work grows with the distinct values times the grid size.
    """
    stats = long.groupBy("column_name", label).agg(
        F.count("*").alias("n"), F.stddev_samp("value").alias("sd"))
    bw = stats.select("column_name", label, "n",
                      (F.pow(F.col("n").cast("double"), -0.2) * F.col("sd")).alias("h"))
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    weights = long.groupBy("column_name", label, "value").agg(F.count("*").alias("w"))
    spread = (weights.join(F.broadcast(bw), ["column_name", label])
              .join(F.broadcast(ranges), "column_name")
              .select("column_name", label, "value", "w", "n", "h",
                      F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("point"), "lo", "hi"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (grid_points - 1)
    z = (x - F.col("value")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.sqrt(F.lit(2 * 3.141592653589793))
    contrib = F.when(F.col("h") > 0, F.col("w") * kernel / (F.col("n") * F.col("h")))
    return (spread.groupBy("column_name", label, "point").agg(F.first(x).alias("x"), F.sum(contrib).alias("density"))
            .select("column_name", label, "point", "x", "density"))
