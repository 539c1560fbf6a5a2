"""Feature pruning: features dominated by one value, and near-linear copies of earlier ones."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NAN = float("nan")


def dominated_features(df: DataFrame, features: list[str], threshold: float = 0.8,
                       max_distinct: int = 8) -> list[str]:
    """Features with at most ``max_distinct`` values (NULL counting as one) of which one
    non-NULL value covers strictly more than ``threshold`` of the rows.

    The rows are read once. Each task counts its values of every feature and gives a feature up
    once it has seen too many, so it holds and passes on a few counts per feature.
    """
    if not features:
        return []
    wide = df.select(*[F.col(f).cast("double").alias(f"_{i}") for i, f in enumerate(features)])
    counts = wide.mapInArrow(partial(_count_few_values, max_distinct), "feature int, value double, n long")
    per_value = counts.groupBy("feature", "value").agg(
        F.sum("n").alias("n"), F.bool_or(F.col("n").isNull()).alias("many"))
    per_feature = per_value.groupBy("feature").agg(
        F.count("*").alias("values"), F.sum("n").alias("rows"), F.bool_or("many").alias("many"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top"))
    dropped = per_feature.where(~F.col("many") & (F.col("values") <= max_distinct)
                                & (F.col("top") > F.lit(threshold) * F.col("rows")))
    return [features[i] for i in sorted(r["feature"] for r in dropped.collect())]


def _count_few_values(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per column its values and how often each occurs; one row without a count for a column of
    more than ``limit`` values."""
    found: dict[int, dict | None] = {}
    for batch in batches:
        for i, column in enumerate(batch.columns):
            seen = found.setdefault(i, {})
            if seen is None:
                continue
            counted = column.value_counts()
            # Arrow tells 0.0 from -0.0, which are one value here.
            if len(counted) <= limit + 1:
                for value, n in zip(counted.field("values").to_pylist(), counted.field("counts").to_pylist()):
                    value = NAN if value != value else value
                    seen[value] = seen.get(value, 0) + n
            if len(counted) > limit + 1 or len(seen) > limit:
                found[i] = None
    rows = [(i, value, n) for i, seen in found.items() for value, n in ({None: None} if seen is None else seen).items()]
    types = {"feature": pa.int32(), "value": pa.float64(), "n": pa.int64()}
    yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types.values())], names=list(types))


def drop_dominated_features(df: DataFrame, features: list[str], threshold: float = 0.8,
                            max_distinct: int = 8) -> list[str]:
    """The features that survive ``dominated_features``, in their input order."""
    dropped = set(dominated_features(df, features, threshold, max_distinct))
    return [f for f in features if f not in dropped]


def correlation_matrix(df: DataFrame, features: list[str]):
    """Pearson correlations of the zero-filled features, aggregated on the executors; only
    the features-by-features matrix reaches the driver."""
    filled = df.select(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(filled).select("_v")
    return Correlation.corr(vec, "_v", "pearson").first()[0].toArray()


def drop_correlated_features(df: DataFrame, features: list[str], threshold: float = 0.95) -> list[str]:
    """In input order, each kept feature removes every later feature whose absolute
    correlation with it is strictly above ``threshold``. Constant features have no defined
    correlation, so they neither remove nor are removed."""
    if len(features) < 2 or df.isEmpty():
        return list(features)
    corr = correlation_matrix(df, features)
    removed: set[int] = set()
    for i in range(len(features)):
        if i in removed:
            continue
        for j in range(i + 1, len(features)):
            c = corr[i][j]
            if j not in removed and not math.isnan(c) and abs(c) > threshold:
                removed.add(j)
    return [f for k, f in enumerate(features) if k not in removed]
