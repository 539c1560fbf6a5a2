"""Seeded, repeatable samples of labelled users: a hold-out split and class-rebalanced bags.

Randomness comes from a hash of the seed and the row's own key, so a draw depends neither
on row order nor on partitioning. Exact positions in a seeded random order are computed
without funnelling a class through one task: rows fall into buckets by the top bits of
their hash, buckets are ranked in parallel, and each bucket's offset is the cumulative
count of the buckets before it (one small row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "msno"
LABEL = "is_churn"

# Least number of top bits of the 64-bit hash used to split a ranking into independent
# buckets, and the rows a bucket should hold at most on average; larger groups get more bits.
RANK_BUCKET_BITS = 10
ROWS_PER_RANK_BUCKET = 1_000_000


def rank_bucket_bits(rows: int) -> int:
    """Bucket bits for ranking ``rows`` rows of one group: enough buckets that each holds
    about ``ROWS_PER_RANK_BUCKET`` rows or fewer, never fewer than ``2 ** RANK_BUCKET_BITS``."""
    buckets = -(-max(rows, 1) // ROWS_PER_RANK_BUCKET)
    return min(max(RANK_BUCKET_BITS, buckets.bit_length()), 30)


def uniform(seed: int, *cols) -> Column:
    """A deterministic value in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def holdout_split(pairs: DataFrame, fraction: float = 0.2, seed: int = 2017) -> DataFrame:
    """``is_valid`` for about ``fraction`` of users, chosen by a hash of the user id only, so
    both rows of a user listed with two labels land on the same side."""
    return pairs.withColumn("is_valid", uniform(seed, F.col(KEY)) < F.lit(fraction))


def exact_positions(df: DataFrame, group_cols: list[str], hash_col: str, tie_cols: list[str],
                    out: str = "pos", bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """0-based position of each row within ``group_cols`` in order of ``hash_col`` (a uniform
    64-bit hash), ties broken by ``tie_cols``.

    Rows are split into buckets by the top bits of the hash; positions inside a bucket come
    from a window over that bucket alone, and bucket offsets from the running total of the
    per-bucket counts, which hold at most ``2 ** bits`` rows per group.
    """
    bucket = F.shiftrightunsigned(F.col(hash_col), 64 - bits)
    # Order buckets by the signed value of their hashes so that the ranking follows hash order.
    signed_bucket = F.when(bucket >= (1 << (bits - 1)), bucket - (1 << bits)).otherwise(bucket)
    rows = df.withColumn("_bucket", signed_bucket)
    counts = rows.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(hash_col, *tie_cols)
    ranked = rows.withColumn("_inner", F.row_number().over(inside) - 1)
    # At most 2 ** bits offsets per group, so the table is small by construction.
    return (ranked.join(F.broadcast(offsets), [*group_cols, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_inner"))
            .drop("_bucket", "_offset", "_inner"))


def class_counts(pairs: DataFrame) -> tuple[int, int]:
    """(P, N): rows with label 1 and with label 0."""
    row = pairs.agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count_if(F.col(LABEL) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def balanced_bags(pairs: DataFrame, n_bags: int = 10, ratio: int = 2, seed: int = 2017,
                  counts: tuple[int, int] | None = None) -> DataFrame:
    """``n_bags`` training bags of ``(bag, msno, is_churn)``.

    With ``P`` churners and ``N`` stayers, bag ``i`` holds the stayers at positions
    ``[i*P, (i+1)*P)`` of a seeded random order (none are shared between bags) and
    ``k = N // n_bags // ratio`` churners drawn without replacement, afresh for each bag.
    ``P > k`` is required.
    """
    p, n = counts or class_counts(pairs)
    k = n // n_bags // ratio
    if p <= k:
        raise ValueError(f"need more churners than the {k} drawn per bag, found {p}")
    stayers = pairs.where(F.col(LABEL) == 0).withColumn("_h", F.xxhash64(F.lit(seed), F.col(KEY)))
    stayers = exact_positions(stayers, [], "_h", [KEY], bits=rank_bucket_bits(n))
    stayer_bags = (stayers.where(F.col("pos") < n_bags * p)
                   .select((F.col("pos") / p).cast("int").alias("bag"), KEY, LABEL))
    churners = (pairs.where(F.col(LABEL) == 1)
                .select(KEY, LABEL, F.explode(F.sequence(F.lit(0), F.lit(n_bags - 1))).alias("bag")))
    churners = churners.withColumn("_h", F.xxhash64(F.lit(seed), F.col("bag"), F.col(KEY)))
    drawn = exact_positions(churners, ["bag"], "_h", [KEY], bits=rank_bucket_bits(p)).where(F.col("pos") < k)
    return stayer_bags.unionByName(drawn.select("bag", KEY, LABEL))


def original_ratio_bags(pairs: DataFrame, n_bags: int = 10, seed: int = 2017) -> DataFrame:
    """Bags that keep about the original stayer-to-churner ratio: ``ratio = N // P``."""
    p, n = class_counts(pairs)
    if p == 0:
        raise ValueError("no churners to draw")
    return balanced_bags(pairs, n_bags=n_bags, ratio=max(n // p, 1), seed=seed, counts=(p, n))
