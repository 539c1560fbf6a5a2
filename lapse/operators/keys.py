"""Hot-key lists: users with so many rows that they take a split path, and how those lists
are used to route rows without assuming they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.session import shared_dir

# Largest key list that is sent to every executor as a broadcast filter (a few MB of ids).
BROADCAST_KEY_LIMIT = 200_000


def hot_keys(df: DataFrame, key: str, threshold: int) -> tuple[DataFrame, int]:
    """Keys with more than ``threshold`` rows in ``df``, and their number.

    The list is written once to the shared checkpoint folder, so the count and every later
    join read it back instead of re-aggregating the input.
    """
    shared_dir(df.sparkSession)
    keys = (df.groupBy(key).agg(F.count("*").alias("_n"))
            .where(F.col("_n") > threshold).select(key).checkpoint())
    return keys, keys.count()


def key_filter(keys: DataFrame, n_keys: int, limit: int | None = None) -> DataFrame:
    """The key list marked for broadcast when it holds at most ``limit`` keys; a longer list
    is joined by shuffling on the key, which the per-key aggregation after it reuses."""
    limit = BROADCAST_KEY_LIMIT if limit is None else limit
    return F.broadcast(keys) if n_keys <= limit else keys
