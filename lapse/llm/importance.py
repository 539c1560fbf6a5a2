"""Choosing high-quality documents by importance resampling over hashed n-grams.

Two bag-of-n-grams models are fitted: one on texts that reviewers labelled good (the target) and
one on the whole raw corpus. A document's importance is the logarithm of the ratio of its
likelihoods; adding Gumbel noise and taking the k largest sums draws k documents without
replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.hashing import chained, slices, word_hashes
from lapse.llm.samples import labelled_texts
from lapse.llm.staging import staged

BUCKETS = 1 << 14
PRIOR = 50.0  # pseudo-counts that draw rarely seen buckets to equal likelihoods
LENGTH = 100  # n-grams that a longer text counts as, so that small biases don't add up over its length
LABELLED = 50_000  # labelled documents used, in the order of a hash of their ids


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every word and word pair, and the index of its text."""
    words, bounds = word_hashes(texts, signs=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inner = owner[1:] == owner[:-1]
    keys = np.concatenate([words, chained(words, 2)[inner]])
    return (keys % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[1:][inner]])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts; every task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_buckets(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    for bucket, n in sums.collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def importance(docs: DataFrame, target: np.ndarray, raw: np.ndarray, seed: int) -> DataFrame:
    """Adds ``importance`` (log likelihood ratio, 0 without words) and ``draw`` (with Gumbel noise)."""
    expected = raw * (target.sum() / max(1.0, raw.sum()))
    ratio = docs.sparkSession.sparkContext.broadcast(np.log((target + PRIOR) / (expected + PRIOR)))

    @F.pandas_udf("double")
    def score(texts):
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        out = []
        for part in slices(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            buckets, owner = _buckets(part.column("text"))
            size = np.bincount(owner, minlength=len(part))
            out.append(np.bincount(owner, ratio.value[buckets], minlength=len(part)) * (LENGTH / np.maximum(size, LENGTH)))
        return texts.__class__(np.concatenate(out) if out else np.empty(0))

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.withColumn("importance", score("text")).withColumn(
        "draw", F.col("importance") - F.log(-F.log(uniform)))


def top_threshold(draws: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``draw``, exactly, without sorting all rows.

    An approximate quantile brackets it within a few ten-thousandths of the rows; only those
    are ordered.
    """
    n = draws.count()
    if k >= n:
        return float("-inf")
    if k <= 0:
        return float("inf")
    share, slack = 1 - k / n, 3e-4
    low, high = draws.agg(F.percentile_approx("draw", F.array(F.lit(max(0.0, share - slack)), F.lit(min(1.0, share + slack))),
                                              10_000)).first()[0]
    above = draws.where(F.col("draw") > high).count()
    band = draws.where(F.col("draw").between(low, high)).select("draw").orderBy(F.desc("draw"))
    return band.limit(k - above).agg(F.min("draw")).first()[0]


def resample(docs: DataFrame, labels: DataFrame, least: float = -5.0, seed: int = 23,
             labelled: int = LABELLED) -> DataFrame:
    """Marks the documents that importance resampling selects.

    ``labels`` has doc_id and quality (1 is good). The number of documents drawn, k, is that of
    all documents whose importance is at least ``least``, by default a twentieth per n-gram against
    them.

    Returns the rows and columns of ``docs`` with importance (double) and kept (boolean) added or
    replaced. Null, empty and blank texts have importance 0. Equal rows draw equal numbers, and
    ties with the last one drawn are kept. Without good labelled texts every importance is 0 and
    all rows are kept.
    """
    rows = docs.drop("importance", "draw", "kept")
    target = bucket_counts(labelled_texts(docs, labels.where("quality = 1"), "quality", labelled))
    if not target.any():
        return rows.withColumns({"importance": F.lit(0.0), "kept": F.lit(True)})
    scored = importance(rows, target, bucket_counts(docs), seed)
    draws = staged(scored.select("importance", "draw"), "importance")
    k = draws.where(F.col("importance") >= least).count()
    return scored.withColumn("kept", F.col("draw") >= top_threshold(draws, k)).drop("draw")
