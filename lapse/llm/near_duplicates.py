"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates.

One hash per shingle fills all bins of a signature; an empty bin borrows the value of a full bin
that a fixed random order names (optimal densification), so two sets agree in a bin with the
probability of their similarity. Bands of five bins are bucket keys.

Documents with equal shingle sets form one class and only one member of a class is compared.
In every bucket each class is compared with one hub, its smallest id, so a bucket of n classes
costs n - 1 comparisons. Where that leaves a bucket in several components, its classes may still
be similar to each other though not to the hub. These are looked up by their rarest shingles: two
sets of a wanted similarity differ in so few members that some shingle is among the first of both,
rarest first, and edits that two copies don't share never meet. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.components import connected_components
from lapse.llm.hashing import mix, shingle_sets, slices
from lapse.llm.staging import staged

BANDS, ROWS = 32, 5  # two sets of similarity 0.8 share no band in 3 of a million cases
RARITY_SLOTS = 1 << 20  # counters for how common shingles are

_BINS = BANDS * ROWS
_EDGES = np.array([i * 2**64 // _BINS for i in range(_BINS)], dtype=np.uint64)
_BORROW = np.random.default_rng(7).permuted(np.tile(np.arange(_BINS), (_BINS, 1)), axis=1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket keys of one non-empty sorted set of hashes."""
    at = np.searchsorted(shingles, _EDGES)
    full = np.diff(at, append=len(shingles)) > 0
    bins = shingles[np.minimum(at, len(shingles) - 1)]
    if not full.all():
        empty = np.flatnonzero(~full)
        order = _BORROW[empty]
        bins[empty] = bins[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in bins.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + row)
    return keys.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, the size of its shingle set, a digest of the set and its bucket keys
    (both null for a text without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), words))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                keep = []
                for one, other in zip(shingle_sets(part.column("text_a"), words),
                                      shingle_sets(part.column("text_b"), words)):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(100 * both >= percent * (len(one) + len(other) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep))

    sided = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    sided = sided.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return sided.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _star(members: DataFrame) -> DataFrame:
    return members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold the shingles of each slot. It only sets the order of shingles, so
    shingles that share a slot do no harm."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                own = np.concatenate(list(shingle_sets(part.column("text"), words)))
                np.add.at(total, (own % np.uint64(RARITY_SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    sums = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_SLOTS, np.int64)  # at most one row per slot has come
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _rare_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(shingle, place, size, doc_id, root): the shingles, rarest first, by which a similar set of the
    same size or a smaller one can be found."""
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, words))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, sizes = [], []
                for own in shingle_sets(part.column("text"), words):
                    shared = -(-percent * len(own) // 100)  # at least, with a smaller set
                    order = np.lexsort((own, counts.value[(own % np.uint64(RARITY_SLOTS)).astype(np.int64)]))
                    rows.append(own[order[:len(own) - shared + 1]])
                    sizes.append(len(own))
                lengths = [len(row) for row in rows]
                columns = [np.repeat(part.column(c).to_numpy(), lengths) for c in ("doc_id", "root")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows).view(np.int64)), pa.array(np.concatenate([np.arange(n) for n in lengths])),
                     pa.array(np.repeat(sizes, lengths)), *map(pa.array, columns)], ["shingle", "place", "size", "doc_id", "root"])

    return texts.select("doc_id", "root", "text").mapInArrow(first, "shingle long, place long, size long, doc_id long, root long")


def _across(members: DataFrame, roots: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Candidates between components that share a bucket."""
    placed = (members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_texts = staged(texts.join(placed.join(mixed.select("bucket"), "bucket").select("doc_id", "root").distinct(), "doc_id"), "texts")
    rare = staged(_rare_shingles(open_texts, words, percent), "rare-shingles")
    # Of every shingle's texts, those outside its largest component meet all others.
    per_root = rare.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = per_root.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("major"), F.count("*").alias("roots"))
    split = staged(rare.join(largest.where("roots > 1").drop("roots"), "shingle"), "rare-shingles")
    one, other = split.where("root != major").alias("one"), split.alias("other")
    least = F.ceil(F.lit(percent) * (F.col("one.size") + F.col("other.size")) / F.lit(100 + percent) - 1e-9)
    near = ((F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.root") != F.col("other.root"))
            & (F.col("one.place") <= F.col("one.size") - least) & (F.col("other.place") <= F.col("other.size") - least))
    return one.join(other, near).select(F.least("one.doc_id", "other.doc_id").alias("a"),
                                        F.greatest("one.doc_id", "other.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns per row:
    doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable over links,
    its own included) and kept (doc_id = component_id).

    A set holds the runs of ``words`` lower-cased words, or the whole text as one run if it has
    fewer. Null, empty and blank texts have no set and are linked with nothing. Ids are expected
    to be unique: repeated rows are copies of each other, and links of an id with several texts are
    confirmed on the smallest. A row without an id joins its group but is kept only where no
    member has one.
    """
    rows = staged(signatures(docs, words), "signatures")
    classes = staged(rows.where("digest is not null").groupBy("digest")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "classes")
    buckets = classes.where("doc_id is not null").select("doc_id", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    members = staged(buckets.join(shared, "bucket"), "buckets")
    wanted = members.select("doc_id").distinct()
    texts = staged(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
                   .groupBy("doc_id").agg(F.min("text").alias("text")), "texts")

    links = staged(_confirmed(staged(_star(members), "pairs"), texts, words, percent), "confirmed")
    roots = connected_components(links)
    found = staged(_confirmed(staged(_across(members, roots, texts, words, percent), "pairs"), texts, words, percent), "confirmed")
    if not found.isEmpty():
        roots = connected_components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).union(found))

    grouped = (classes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("digest", F.coalesce("root", "doc_id").alias("component_id")))
    joined = rows.drop("bands").join(grouped, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
