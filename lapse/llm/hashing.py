"""Hashes of words and word shingles for many texts at once, as numpy arrays.

A text's bytes enter a polynomial sum modulo 2**64, so the hash of every word is a difference of
two prefix sums: no Python code runs per word. Working memory is about 40 bytes per text byte,
which is why callers pass texts in slices of bounded size (``slices``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Kinds of bytes: white space, signs, and all that words are spelled with.
_KINDS = np.full(256, 2, dtype=np.uint8)
_KINDS[[x for x in range(128) if not chr(x).isalnum()]] = 1
_KINDS[_SPACE] = 0
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(n, _BASE, dtype=np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about half a megabyte of text each (one row at least)."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array, lower: bool = False, signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and where each text's words begin.

    Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z first, ``signs``
    makes runs of ASCII punctuation words of their own. Text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``. A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    n = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = _KINDS[data] if signs else ~_SPACE[data]
    inside = kinds > 0
    first, last = inside.copy(), inside.copy()
    change = kinds[1:] != kinds[:-1]
    first[1:] &= change
    last[:-1] &= change
    opening = offsets[:-1][offsets[:-1] < n]
    closing = offsets[1:][offsets[1:] > 0] - 1
    first[opening] = inside[opening]
    last[closing] = inside[closing]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(max(SLICE_BYTES, 1 << (n - 1).bit_length()))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWERED if lower else _BYTE_VALUES)[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets)


def chained(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` successive word hashes."""
    runs = max(0, len(words) - length + 1)
    out = np.zeros(runs, dtype=np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(_BASE) + words[i:i + runs])
    return out


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text: the sorted distinct hashes of its runs of ``length`` lower-cased words.

    A text with fewer words, but at least one, has the hash of its whole word sequence; one
    without words has an empty set.
    """
    words, bounds = word_hashes(texts, lower=True)
    runs = chained(words, length)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= length:
            yield np.unique(runs[start:end - length + 1])
        else:
            yield chained(words[start:end], end - start) if end > start else runs[:0]
