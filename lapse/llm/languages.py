"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, counts which byte follows.
The cost of a byte is its exact code length under the longest context known: a seen byte costs
by its count, an unseen one an escape and then its cost under the next shorter context, with the
bytes already excluded. The counts are frozen after fitting, so all code lengths are computed once
into one table and a text is scored by table look-ups. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.hashing import slices
from lapse.llm.samples import evenly_sampled

FITTED = 4_000  # texts per language
SYMBOLS = 96  # bytes that are told apart; rarer ones share the last symbol
LEAST_SEEN = 8  # times that a three-byte context must occur to be a node of the tree

# White space is one symbol (0), digits one, ASCII punctuation one; letters ignore case.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [0 if chr(x).isspace() or x < 32 else 1 if chr(x).isdigit() else ord(chr(x).lower()) if chr(x).isalpha() else 2
                 for x in range(128)]


@dataclass
class CodeLengths:
    languages: list[str]
    symbols: np.ndarray  # symbol of each byte
    contexts: np.ndarray  # row of ``bits`` for each context of three symbols
    bits: np.ndarray  # (context row * number of symbols + next symbol, language)


def _with_context(texts: pa.Array, symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The symbols of all texts in one row, the three before each, and where texts start and end.
    Before its first byte a text has white space."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.int32), [np.empty(0, np.int32)] * 3, np.zeros(len(texts) + 1, np.int64)
    row = symbols[np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]].astype(np.int32)
    offsets = offsets - offsets[0]
    starts = offsets[:-1][offsets[:-1] < len(row)]
    before, last = [], row
    for _ in range(3):
        last = np.concatenate([[0], last[:-1]]).astype(np.int32)
        last[starts] = 0
        before.append(last)
    return row, before, offsets


def _count_runs(texts: DataFrame) -> pd.DataFrame:
    """(label, run, n): how often each run of four folded bytes occurs per label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, (a, b, c), offsets = _with_context(part.column("text"), _FOLDED)
                runs = (((c.astype(np.int64) << 8 | b) << 8 | a) << 8) | row
                labels = np.array(part.column("label").to_pylist(), dtype=object)
                for label in set(labels):
                    own = [runs[offsets[i]:offsets[i + 1]] for i in np.flatnonzero(labels == label)]
                    keys, n = np.unique(np.concatenate(own), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["label", "run", "n"])

    counted = texts.mapInArrow(count, "label string, run long, n long").groupBy("label", "run").agg(F.sum("n").alias("n"))
    return counted.toPandas()  # bounded by the runs that FITTED texts per language hold


def _extended(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next symbol (last axis) from its counts in a context and the
    probabilities in the next shorter one."""
    total = counts.sum(-1, keepdims=True)
    kinds = (counts > 0).sum(-1, keepdims=True)
    unseen = np.where(counts > 0, 0, shorter)
    left = unseen.sum(-1, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
    seen = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, seen + escape * unseen / np.where(left > 0, left, 1), shorter)


def fit_languages(docs: DataFrame, label: str = "lang", rows: int = FITTED) -> CodeLengths:
    """Context trees of all values of ``label``, each from about ``rows`` texts."""
    counted = _count_runs(evenly_sampled(docs, label, rows))
    languages = sorted(counted.label.unique())
    if not languages:
        return CodeLengths([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    folded = np.stack([(counted.run.to_numpy() >> s) & 255 for s in (24, 16, 8, 0)])
    weight = counted.n.to_numpy()
    often = np.bincount(folded[3], weight, minlength=256)
    often[0] = np.inf  # white space stays symbol 0
    size = min(SYMBOLS, int((often > 0).sum()) + 1)
    number = np.full(256, size - 1)
    number[np.argsort(-often, kind="stable")[:size - 1]] = np.arange(size - 1)
    c, b, a, s = number[folded]
    which = np.searchsorted(languages, counted.label.to_numpy())

    def tally(context: np.ndarray, contexts: int) -> np.ndarray:
        flat = np.bincount((which * contexts + context) * size + s, weight, minlength=len(languages) * contexts * size)
        return flat.reshape(len(languages), contexts, size)

    one = _extended(tally(np.zeros_like(s), 1), np.full((len(languages), 1, size), 1 / size))
    two = _extended(tally(a, size), one)
    three = _extended(tally(b * size + a, size * size), np.tile(two, (1, size, 1)))
    longest = (c * size + b) * size + a
    nodes = np.flatnonzero(np.bincount(longest, weight, minlength=size**3) >= LEAST_SEEN)
    row = np.full(size**3, -1)
    row[nodes] = np.arange(len(nodes))
    known = row[longest] >= 0
    which, s, weight = which[known], s[known], weight[known]
    four = _extended(tally(row[longest[known]], max(1, len(nodes))), three[:, nodes % (size * size)] if len(nodes) else three[:, :1])
    bits = -np.log2(np.concatenate([three, four], axis=1)).reshape(len(languages), -1).T.astype(np.float32)
    contexts = np.where(row >= 0, row + size * size, np.arange(size**3) % (size * size)).astype(np.int32)
    return CodeLengths(languages, number[_FOLDED].astype(np.uint8), contexts, np.ascontiguousarray(bits))


def code_lengths(texts: pa.Array, model: CodeLengths) -> np.ndarray:
    """Bits that each text (row) takes in each language (column)."""
    size = len(model.bits) // (int(model.contexts.max()) + 1)
    row, (a, b, c), offsets = _with_context(texts, model.symbols)
    bits = model.bits.take(model.contexts[(c * size + b) * size + a] * size + row, axis=0)
    out = np.zeros((len(texts), len(model.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(bits, offsets[filled], axis=0, dtype=np.float64)
    return out


def identify(text: str | Column, docs: DataFrame, model: CodeLengths) -> Column:
    """A struct of lang_pred and score for the text column of ``docs``.

    ``score`` is the posterior probability of the language under equal priors. A null text or one
    without a letter is ``und`` with score 0, as is every text when no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], ["text"])
        bits = np.concatenate([code_lengths(part.column("text"), shared.value) for part in slices(column, "text")])
        best = bits.argmin(1)
        odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pd.DataFrame({"lang_pred": np.array(shared.value.languages, dtype=object)[best], "score": 1 / odds})

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds or replaces lang_pred and score, learned from ``text`` and ``lang`` of ``labelled``."""
    rows = docs.drop("lang_pred", "score")
    found = rows.withColumn("_found", identify("text", docs, fit_languages(labelled)))
    return found.select(*rows.columns, "_found.lang_pred", "_found.score")
