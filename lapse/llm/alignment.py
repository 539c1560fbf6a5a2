"""Aligning two tokenizers over a corpus: which of their tokens cover the same bytes, and how often.

Neither vocabulary has a token that runs from a word into the space behind it, so a text is aligned
word by word and each distinct word once. Most tokens have a twin with the same bytes in
the other vocabulary; such links are counted in one vector as long as the vocabulary. Only the
others are counted as pairs of ids, and only these are shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.hashing import slices
from lapse.llm.staging import staged

REMEMBERED = 400_000  # distinct words that a task keeps aligned
REMEMBERED_BYTES = 1 << 26
PAIRS_AT_ONCE = 2_000_000  # id pairs whose counts are sent to the executors together (12 bytes each)

# How the byte-level vocabulary parts a text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Words part at a space behind anything but white space. A word holds other white space that follows.
_GAP = re.compile(rf" (?<=[^{_WHITE}] )")
_FIRST = " ."  # opens every encoded text


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and ``twin``: per A id the B id with the same
    bytes, or -1."""

    def __init__(self, ranks: bytes, model: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(rf"[^▁{_WHITE}]▁", piece) for piece in pieces):
            raise ValueError("a piece runs over the end of a word, so words can't be aligned one by one")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        by_id = {i: token for token, i in known.items()}
        self.bytes_a = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.size_a, self.size_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        ids = {token: i for i, token in reversed(list(enumerate(self.bytes_b)))}
        self.twin = np.array([ids.get(token, -1) if token else -1 for token in self.bytes_a])
        self.names = [b"%d%s" % (i, end) for end in (b",", b"|") for i in range(len(self.bytes_a))]
        self.names += [b"%d%s" % (i, end) for end in (b",", b";", b"\n") for i in range(len(self.bytes_b))]


@dataclass
class Words:
    """Aligned words. ``links`` holds the A id and B id of every link, word after word; ``n_links``
    says how many each word has. A word that a vocabulary can't give back is not ``whole``."""

    groups: list[bytes]
    links: np.ndarray
    n_links: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    whole: np.ndarray


def _spelled(v: Vocabularies, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
             cuts: np.ndarray, word_ends: np.ndarray) -> list[bytes]:
    """Per word the ids of its groups as text. Every id is named with the sign that follows it."""
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    last_a, last_b = cuts[group_a] == ends_a, cuts[group_b] == ends_b
    named = np.empty(len(a) + len(b), np.int64)
    named[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + last_a * len(v.bytes_a)
    closing = last_b.astype(np.int64) + np.isin(ends_b, word_ends, assume_unique=True)
    named[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + 2 * len(v.bytes_a) + closing * len(v.bytes_b)
    return b"".join(map(v.names.__getitem__, named.tolist())).split(b"\n")[1:-1]


def align_words(vocabularies: Vocabularies, words: list[str], grouped: bool = True) -> Words:
    """Aligns words that follow each other, each with the space before it. The text of their groups
    stays empty unless ``grouped``."""
    v, text = vocabularies, " ".join([_FIRST, *words])
    a, b = np.array(v.a.encode_ordinary(text)), np.array(v.b.encode(text[1:]))
    if b"".join(map(v.bytes_b.__getitem__, b.tolist())) != text.encode():
        if len(words) > 1:  # find the words that the piece vocabulary changes
            half = len(words) // 2
            one, two = align_words(v, words[:half], grouped), align_words(v, words[half:], grouped)
            return Words(one.groups + two.groups, *(np.concatenate([getattr(one, k), getattr(two, k)]) for k in
                                                    ("links", "n_links", "n_a", "n_b", "n_groups", "whole")))
        none = np.zeros(1, np.int64)
        return Words([b""], np.empty((0, 2), np.int64), none, none, none, none, np.zeros(1, bool))
    ends_a, ends_b = np.cumsum(v.size_a[a]), np.cumsum(v.size_b[b])
    word_ends = np.cumsum([len(_FIRST), *(len(w.encode()) + 1 for w in words)])
    in_a, in_b = np.zeros((2, word_ends[-1] + 1), bool)
    in_a[ends_a] = in_b[ends_b] = True
    ends = np.flatnonzero(in_a | in_b)  # every stretch between two ends is the overlap of one A and one B token
    links = np.stack([a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]], axis=1)
    cuts = np.flatnonzero(in_a & in_b)
    per_word = [np.diff(np.searchsorted(x, word_ends, side="right")) for x in (ends, ends_a, ends_b, cuts)]

    groups = _spelled(v, a, b, ends_a, ends_b, cuts, word_ends) if grouped else [b""] * len(words)
    skipped = np.searchsorted(ends, word_ends[0], side="right")
    return Words(groups, links[skipped:], *per_word, np.ones(len(words), bool))


class AlignedTexts:
    """Aligns texts and remembers their words. ``value(words)`` may add a row of numbers per word,
    which are summed per text like the token counts. The groups are spelled out if ``grouped``."""

    def __init__(self, vocabularies: Vocabularies, value=None, grouped: bool = True):
        self.vocabularies, self.value, self.grouped = vocabularies, value, grouped
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.parts: list[Words] = []
        self.numbers = np.empty((0, 0))
        self.bytes = 0

    def _learn(self, new: set[str], closing: set[str]) -> None:
        # Words with white space behind them end a text, so none may follow.
        for words in filter(None, [list(new - closing), *([w] for w in new & closing)]):
            part = align_words(self.vocabularies, words, self.grouped)
            numbers = np.stack([part.n_a, part.n_b, part.n_groups, part.n_links, ~part.whole], axis=1)
            if self.value:
                numbers = np.concatenate([numbers, self.value(part)], axis=1)
            self.places.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
            self.groups += part.groups
            self.parts.append(part)
            self.numbers = np.concatenate([self.numbers, numbers]) if self.numbers.size else numbers
            self.bytes += sum(map(len, words)) + sum(map(len, part.groups))

    def places_of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The word places of all texts in a row, and how many words each text has."""
        words = [_GAP.split(text) if text else [] for text in texts]
        new = set(chain.from_iterable(words)).difference(self.places)
        if new:
            self._learn(new, {row[-1] for row, text in zip(words, texts) if text and text[-1].isspace()})
        places = map(self.places.__getitem__, chain.from_iterable(words))
        return np.fromiter(places, np.int64), np.array([len(row) for row in words])

    def full(self) -> bool:
        return len(self.groups) > REMEMBERED or self.bytes > REMEMBERED_BYTES


def _sums(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of successive rows, ``sizes`` of them each."""
    totals = np.concatenate([np.zeros((1, numbers.shape[1]), np.int64), np.cumsum(numbers, axis=0)])
    ends = np.cumsum(sizes)
    return totals[ends] - totals[ends - sizes]


def link_counts(docs: DataFrame, files) -> DataFrame:
    """(a, b, n): how many links tie two ids, in parts to be summed; b is null for twins."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(*files.value)
        texts, twins = AlignedTexts(vocabularies, grouped=False), np.zeros(len(vocabularies.twin), np.int64)
        times = np.zeros(0, np.int64)

        def pairs() -> pa.RecordBatch:
            links = np.concatenate([p.links for p in texts.parts] or [np.empty((0, 2), np.int64)])
            n_links = np.concatenate([p.n_links for p in texts.parts] or [np.empty(0, np.int64)])
            weight = np.repeat(times, n_links)
            is_twin = vocabularies.twin[links[:, 0]] == links[:, 1]
            np.add.at(twins, links[is_twin, 0], weight[is_twin])
            codes, at = np.unique(links[~is_twin] @ np.array([1 << 32, 1]), return_inverse=True)
            n = np.bincount(at, weight[~is_twin], minlength=len(codes)).astype(np.int64)
            texts.clear()
            return counted(codes >> 32, pa.array(codes & 0xFFFFFFFF, pa.int64()), n)

        def counted(a: np.ndarray, b: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            some = n > 0
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b, pa.array(n)], ["a", "b", "n"]).filter(pa.array(some))

        for batch in batches:
            for part in slices(batch, "text"):
                places, sizes = texts.places_of(part.column("text").to_pylist())
                lost = np.repeat(_sums(texts.numbers[places, 4:5], sizes)[:, 0] > 0, sizes) if len(places) else places > 0
                times = np.pad(times, (0, len(texts.groups) - len(times))) + np.bincount(places[~lost], minlength=len(texts.groups))
                if texts.full():
                    yield pairs()
                    times = times[:0]
        yield pairs()
        yield counted(np.arange(len(twins)), pa.nulls(len(twins), pa.int64()), twins)

    return docs.select("text").mapInArrow(count, "a long, b long, n long")


def align_tokenizers(docs: DataFrame, ranks: str | None = None, model: str | None = None,
                     pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Aligns the tokens that two tokenizers, A and B, make of every text.

    A is a byte-level vocabulary (``ranks``, a rank file), B a piece vocabulary with byte fallback
    (``model``); by default ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in
    TOKENIZER_DIR. Only the session's own process reads the files. Both see a space before the text.

    Returns per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best, count_sum and
    groups. Where an A and a B token end at the same byte, a group ends; ``groups`` lists the
    ids of all groups, as ``a1,a2|b1;a3|b2,b3``. A link is an A and a B token that share bytes. A
    pair of ids counts as often as links tie it in the whole corpus: count_sum adds up these counts
    over the text's links, n_best is how many links have the highest count of their B id.

    Null and empty texts, and texts that B can't give back exactly, have no tokens: all numbers are 0
    and ``groups`` is empty. Repeated rows count again; other columns are ignored.

    The counts of irregular pairs are sent to the executors ``pairs_at_once`` at a time, and the
    texts are read once for each such part, so memory stays bounded however many pairs there are.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    content = []
    for path in (ranks or os.path.join(folder, "byte_bpe_50k.tiktoken"), model or os.path.join(folder, "piece_bpe_32k.model")):
        with open(path, "rb") as file:
            content.append(file.read())
    files, vocabularies = spark.sparkContext.broadcast(tuple(content)), Vocabularies(*content)

    found = staged(link_counts(docs, files), "links")
    twins = np.zeros(len(vocabularies.twin), np.int64)
    for a, n in found.where("b is null").groupBy("a").agg(F.sum("n")).collect():  # one row per A id
        twins[a] = n
    pairs = staged(found.where("b is not null").groupBy("a", "b").agg(F.sum("n").alias("n")), "links")
    best = np.zeros(len(vocabularies.bytes_b), np.int64)
    np.maximum.at(best, vocabularies.twin, np.where(vocabularies.twin >= 0, twins, 0))
    for b, n in pairs.groupBy("b").agg(F.max("n")).collect():  # one row per B id
        best[b] = max(best[b], n)

    parts = max(1, -(-pairs.count() // pairs_at_once))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for part in range(parts):
        some = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part)
        codes = some.select((F.col("a") * (1 << 32) + F.col("b")).alias("code"), "n").toArrow().sort_by("code")
        counts = spark.sparkContext.broadcast((
            codes["code"].to_numpy(), codes["n"].to_numpy(), twins if part == 0 else np.zeros_like(twins), best))
        rows = _with_counts(rows, files, counts, last=part == parts - 1)
    return rows


def _with_counts(rows: DataFrame, files, counts, last: bool) -> DataFrame:
    """Adds the counts of some pairs to n_best and count_sum; the last time, ``text`` gives way to the
    description of its tokens."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"] if last else rows.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(*files.value)
        codes, totals, twins, best = counts.value

        def value(words: Words) -> np.ndarray:
            a, b = words.links.T
            at = np.minimum(np.searchsorted(codes, (a << 32) + b), max(0, len(codes) - 1))
            known = codes[at] == (a << 32) + b if len(codes) else np.zeros(len(a), bool)
            n = np.where(vocabularies.twin[a] == b, twins[a], np.where(known, totals[at], 0) if len(codes) else 0)
            return _sums(np.stack([(n == best[b]) & (n > 0), n], axis=1), words.n_links)

        texts = AlignedTexts(vocabularies, value)
        for batch in batches:
            for part in slices(batch, "text"):
                if texts.full():
                    texts.clear()
                places, sizes = texts.places_of(part.column("text").to_pylist())
                sums = _sums(texts.numbers[places], sizes) if len(places) else np.zeros((len(sizes), 7), np.int64)
                sums[sums[:, 4] > 0] = 0
                added = [pa.array(sums[:, 5 + i] + part.column(name).to_numpy()) for i, name in enumerate(("n_best", "count_sum"))]
                if last:
                    ends, where = np.cumsum(sizes), places.tolist()
                    groups = [b";".join(map(texts.groups.__getitem__, where[end - size:end])) if n else b""
                              for end, size, n in zip(ends.tolist(), sizes.tolist(), sums[:, 0].tolist())]
                    columns = [part.column("doc_id"), *map(pa.array, sums[:, :4].T), *added, pa.array(groups, pa.binary()).cast(pa.string())]
                else:
                    columns = [part.column("doc_id"), part.column("text"), *added]
                yield pa.RecordBatch.from_arrays(columns, names)

    numbers = "n_a long, n_b long, n_groups long, n_links long, " if last else "text string, "
    return rows.mapInArrow(add, f"doc_id long, {numbers}n_best long, count_sum long" + (", groups string" if last else ""))
