"""Drawing documents that resemble a set of target texts, by importance resampling.

Word runs are hashed into buckets by their CRC. A dictionary automaton (Aho-Corasick) holds every word it
has met between two spaces, with the CRC and the length of the word as its payload. Scanning a text
gives the payloads of its words in order, and the payloads of neighbours combine into the CRC of
the run that they form, so no run is ever spelled out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.hashing import slices
from lapse.llm.staging import staged

DICTIONARY = 300_000  # words that a task's automaton holds; others are hashed as they come

# Bytes of words: digits, letters (A-Z lower-cased) and all that is not ASCII. Others count as spaces.
_FOLDED = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_POLYNOMIAL = 0xEDB88320


@lru_cache(maxsize=4096)
def _shift_table(size: int) -> np.ndarray:
    """What a CRC becomes when ``size`` more bytes follow it, as one table per byte of the CRC."""
    def times(matrix: list[int], vector: int) -> int:
        out = 0
        for row in matrix:
            out ^= row if vector & 1 else 0
            vector >>= 1
        return out

    power = [_POLYNOMIAL, *(1 << i for i in range(31))]  # one zero bit
    columns, bits = [1 << i for i in range(32)], 8 * size
    while bits:
        if bits & 1:
            columns = [times(power, c) for c in columns]
        power = [times(power, c) for c in power]
        bits >>= 1
    table = np.zeros((4, 256), np.uint32)
    for byte in range(4):
        for bit in range(8):
            table[byte, 1 << bit:2 << bit] = table[byte, :1 << bit] ^ np.uint32(columns[8 * byte + bit])
    return table


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRCs of texts joined from two parts, given the parts' CRCs and the second ones' sizes."""
    out = second.copy()
    order = np.argsort(size, kind="stable")
    sizes, starts = np.unique(size[order], return_index=True)
    for n, at in zip(sizes.tolist(), np.split(order, starts[1:])):
        table, crc = _shift_table(n), first[at]
        for byte in range(4):
            out[at] ^= table[byte, (crc >> np.uint32(8 * byte)) & np.uint32(255)]
    return out


class WordDictionary:
    """CRC and length of the words of texts, from an automaton that learns new words as it goes."""

    def __init__(self, limit: int = DICTIONARY):
        self.limit, self.automaton, self.waiting = limit, None, {}

    def _known(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where the words that the automaton knows end, and their payloads."""
        if not self.automaton:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        found = np.array(list(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]

    def _learn(self) -> None:
        """Adds the waiting words once they are half as many as the known ones."""
        known = len(self.automaton or ())
        if len(self.waiting) * 2 > known and known < self.limit:
            self.automaton = self.automaton or ahocorasick.Automaton()
            for word, payload in self.waiting.items():
                self.automaton.add_word(f" {word} ", payload)
            self.automaton.make_automaton()
            self.waiting = {}

    def payloads(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRC and length (bytes) of every word of all texts, and how many words each text has."""
        pieces = [(text or "").encode().translate(_FOLDED) for text in texts]
        data = b" " + b" ".join(pieces) + b" "
        is_word = np.frombuffer(data, np.uint8) != 32
        starts = np.flatnonzero(is_word[1:] & ~is_word[:-1]) + 1
        ends = np.flatnonzero(is_word[:-1] & ~is_word[1:]) + 1  # the space behind each word
        found, payload = self._known(data.decode("latin-1"))
        at = np.searchsorted(ends, found)
        crc, missing = np.zeros(len(ends), np.uint32), np.ones(len(ends), bool)
        crc[at], missing[at] = payload, False
        for i in np.flatnonzero(missing).tolist():
            word = data[starts[i]:ends[i]]
            crc[i] = zlib.crc32(word)
            if len(self.waiting) < self.limit:
                self.waiting[word.decode("latin-1")] = int(crc[i])
        self._learn()
        bounds = np.cumsum([1, *(len(piece) + 1 for piece in pieces)])
        return crc, ends - starts, np.diff(np.searchsorted(starts, bounds))


def run_buckets(words: WordDictionary, texts: list[str | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, the index of its text, and the words per text."""
    crc, size, n_words = words.payloads(texts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    runs, owners, run = [crc], [owner], crc
    space = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    for extra in range(1, longest):
        opened = joined_crc(run[:-1], space[:max(0, len(run) - 1)], np.ones(max(0, len(run) - 1), np.int64))
        run = joined_crc(opened, crc[extra:], size[extra:])
        inside = owner[extra:] == owner[:len(run)]
        runs.append(run[inside])
        owners.append(owner[extra:][inside])
    return (np.concatenate(runs) % np.uint32(buckets)).astype(np.int64), np.concatenate(owners), n_words


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WordDictionary(), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(run_buckets(words, part.column("text").to_pylist(), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in sums.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the logarithm of how much likelier the target texts are to hold it,
    floored; one is added to every count."""
    n, t_all, s_all = len(raw), int(target.sum()), int(raw.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def _weights(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    shared, buckets = docs.sparkSession.sparkContext.broadcast(gain), len(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordDictionary()
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, owner, n_words = run_buckets(words, part.column("text").to_pylist(), longest, buckets)
                n = np.bincount(owner, minlength=len(part))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, owner, shared.value[bucket])
                columns = [part.column("doc_id"), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents, those that resemble the ``target`` texts first of all.

    Features are all runs of up to ``longest`` words. A document's ``weight`` is the floored mean gain of
    its features (see ``gains``), its ``score`` adds Gumbel noise that follows from ``seed`` and doc_id, so
    reruns draw alike. Among documents of at least ``least_words`` words the highest scores are
    drawn, ties to the smaller doc_id.

    Returns per row of ``docs``: doc_id, n_features, weight, score and rank (1 is the highest score; null
    if not drawn). Null and empty texts have no features and weight 0. Repeated rows are drawn
    separately. A row without a doc_id has the noise of an empty id and loses every tie.
    """
    gain = gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = staged(_weights(docs, gain, longest).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")

    # Scores are whole numbers in a narrow range, so a table of their counts gives every score its first rank.
    able = scored.where(F.col("n_words") >= least_words)
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = able.groupBy("score").agg(F.count("*").alias("n")).withColumn("_before", F.coalesce(F.sum("n").over(above), F.lit(0)))
    drawn = percent * able.count() // 100
    places = firsts.where(F.col("_before") < drawn).select("score", "_before")
    tied = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    is_able = F.col("n_words") >= least_words
    ranked = scored.where(is_able).join(places, "score").withColumn("rank", F.col("_before") + F.row_number().over(tied))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~is_able).unionByName(scored.where(is_able).join(places, "score", "left_anti"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))
