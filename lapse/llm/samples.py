"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, the first by a hash of doc_id.

    The sample's ids are few by that bound, so they are broadcast and no text is shuffled.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def evenly_sampled(docs: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) with about ``rows`` documents of each label value, all where there are fewer.

    The label values must be few, like languages: they are counted on the session's process.
    """
    known = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    sizes = dict(known.groupBy(label).count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for value, size in sorted(sizes.items()):
        share = F.when(F.col(label) == value, rows / size).otherwise(share)
    return known.where(draw < share).select("text", F.col(label).alias("label"))
