"""Packing tokenised documents into training sequences of several lengths.

Each task packs the documents it reads, so no token is shuffled. Full windows are cut from long
documents; what remains is routed to the shortest window that holds it. Every tier is then
packed: a window opens with the longest waiting piece of its tier, its gap is filled with the
longest pieces of shorter tiers that fit, and the last gap by cutting one piece. All sequences
are exactly full but at most one per task.
"""

from __future__ import annotations

import ctypes
import os
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from lapse.llm.hashing import slices

WINDOWS = (256, 512, 1024, 2048)
WAITING = 64 * WINDOWS[-1]  # tokens that a task keeps before it packs
STEP = 16 * WINDOWS[-1]  # tokens of a step group
CACHED = 700_000  # words a task remembers the ids of

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_group long"

_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of texts for a vocabulary that lower-cases and only separates words by space.

    Such a tokenizer treats every word alone, so each distinct word is encoded once and its ids
    (little-endian unsigned 32-bit) are remembered. A word of plain lower-case letters skips
    normalising, and signs behind it are a token sequence of their own.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.plain = Tokenizer(self.full.model)  # both use one vocabulary in memory
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split("\n", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        mark, vocabulary = self.plain.model.end_of_word_suffix, self.plain.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # the ids that end a word
        if mark:
            self.last[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _ids(tokenizer: Tokenizer, words: list[str]) -> dict[str, bytes]:
        encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [e.ids for e in encoded]
        data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = list(accumulate(map(len, ids), initial=0))
        return {w: data[4 * start:4 * end] for w, start, end in zip(words, ends, ends[1:])}

    def _letter_ids(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words of plain letters. They are encoded as lines of one text, since a result for every
        word takes longer than the encoding, and cut where the vocabulary marks the end of a word."""
        lines = list(words - {""})
        ids = np.array(self.plain.encode_batch_fast(["\n".join(lines)], add_special_tokens=False)[0].ids, "<u4")
        ends = [0, *((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()]
        if len(ends) <= len(lines):  # not every word's end is marked
            return self._ids(self.plain, list(words))
        data = ids.tobytes()
        return {w: data[start:end] for w, start, end in zip(lines, ends, ends[1:])} | {"": b""}

    def _learn(self, new: list[str]) -> None:
        # A word that isn't plain letters and signs is looked up whole, behind empty letters.
        parts = [m.groups() if (m := _PLAIN.fullmatch(w)) else ("", w) for w in new]
        letters = self._letter_ids({letters for letters, _ in parts})
        others = self._ids(self.full, list({other for _, other in parts}))
        self.known.update(zip(new, [letters[a] + others[b] for a, b in parts]))

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        # A-Z are lowered first, as the vocabulary does; special tokens keep their spelling.
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        rows = pc.ascii_split_whitespace(texts)
        words = rows.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > CACHED:
            self.known.clear()
            new = distinct
        self._learn(new)
        # The ids of the distinct words stand in a row, from where every word takes its own.
        own = [self.known[w] for w in distinct]
        ids, ends = np.frombuffer(b"".join(own), "<u4"), np.cumsum([0, *map(len, own)]) // 4
        word = words.indices.to_numpy()
        until = np.concatenate([[0], np.cumsum(np.diff(ends)[word])])
        taken = np.arange(until[-1]) + np.repeat(ends[word] - until[:-1], np.diff(until))
        data = ids[taken].tobytes()
        cuts = (4 * until[rows.offsets.to_numpy() - rows.offsets[0].as_py()]).tolist()
        return [data[start:end] for start, end in zip(cuts, cuts[1:])]

    def forget(self) -> None:
        """Forgets all words and returns their memory to the system. Both Arrow and the C library would keep
        it, and Spark's idle workers stay while other jobs run."""
        self.known.clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim:
            trim(0)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of this process, since loading a vocabulary takes time."""
    return WordEncoder(definition)


class TierPacker:
    """Packs the documents of one task; ``ready`` holds finished pieces as rows of PIECES."""

    def __init__(self, task: int, windows: tuple[int, ...] = WINDOWS, step: int = STEP):
        self.windows, self.step = windows, step
        self.task = task << 33
        self.waiting: list[tuple] = []  # (tokens, order, doc_id, start, ids, doc_tokens), by length
        self.tokens = self.order = self.sequences = 0
        self.per_window = dict.fromkeys((*windows, 0), 0)
        self.ready: list[tuple] = []

    def _wait(self, doc_id: int, start: int, ids: memoryview, total: int) -> None:
        self.order += 1
        insort(self.waiting, (len(ids) // 4, self.order, doc_id, start, ids, total), key=lambda x: x[:2])
        self.tokens += len(ids) // 4

    def _emit(self, pieces: list[tuple], window: int) -> None:
        group = self.per_window[window] * window // self.step
        self.per_window[window] += 1
        tier = (*self.windows, 0).index(window)
        at = 0
        for length, _, doc_id, start, ids, total in pieces:
            self.ready.append((doc_id, start, length, bytes(ids), total, self.task + self.sequences, at,
                               window or self.windows[-1], self.task + (group << 3) + tier))
            at += length
        self.sequences += 1

    def _take(self, at: int) -> tuple:
        piece = self.waiting.pop(at)
        self.tokens -= piece[0]
        return piece

    def _fill(self, window: int) -> None:
        """One exactly full sequence from the waiting pieces, which hold at least ``window`` tokens."""
        pieces, gap = [], window
        while gap:
            fits = bisect_right(self.waiting, gap, key=lambda x: x[0])
            if fits:
                pieces.append(self._take(fits - 1))
                gap -= pieces[-1][0]
            else:  # all that wait are longer than the gap: cut the shortest
                length, order, doc_id, start, ids, total = self._take(0)
                pieces.append((gap, order, doc_id, start, ids[:4 * gap], total))
                self._wait(doc_id, start + gap, ids[4 * gap:], total)
                gap = 0
        self._emit(pieces, window)

    def pack(self, last: bool = False) -> None:
        shorter = (0, *self.windows)
        for window, below in zip(reversed(self.windows), reversed(shorter[:-1])):
            while self.tokens >= window and bisect_left(self.waiting, below + 1, key=lambda x: x[0]) < len(self.waiting):
                self._fill(window)
        if last:
            for window in reversed(self.windows):
                while self.tokens >= window:
                    self._fill(window)
            if self.waiting:
                self._emit([self._take(0) for _ in range(len(self.waiting))], 0)

    def add(self, doc_id: int, ids: bytes) -> None:
        total, longest, view = len(ids) // 4, self.windows[-1], memoryview(ids)
        whole = total - total % longest
        for start in range(0, whole, longest):
            self._emit([(longest, 0, doc_id, start, view[4 * start:4 * (start + longest)], total)], longest)
        if whole < total:
            self._wait(doc_id, whole, view[4 * whole:], total)
        if self.tokens >= WAITING:
            self.pack()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenises ``text`` and packs all documents, each followed by ``end_id``.

    ``tokenizer`` is a vocabulary file whose tokenizer lower-cases and drops white space
    (``word_bpe_49k.json`` in TOKENIZER_DIR by default); only the session's own process reads it.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens (with the end id), sequence_id, offset in the
    sequence, window (sequence length to train with) and step_group (sequences of one window that
    hold equally many tokens together). A sequence holds 256, 512, 1024 or 2048 tokens; the last of
    a task may hold fewer than 256 and is padded. Null and empty texts are the end id alone;
    repeated rows and rows without an id are packed like others. Rows keep their places when a
    task is run again, as long as ``docs`` is read from files.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    names = [part.split()[0] for part in PIECES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def rows(packer: TierPacker) -> pa.RecordBatch:
        columns = list(zip(*packer.ready)) or [()] * len(names)
        packer.ready = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, packer = _encoder(definition.value), TierPacker(TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                    packer.add(doc_id, ids + end)
                yield rows(packer)
        packer.pack(last=True)
        yield rows(packer)
        encoder.forget()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
