"""Toxicity scores from a learned lexicon, with misspellings and quotations told apart.

Terms are learned from labelled texts: whole words, and word beginnings for languages that build
words from stems. They form a trie. Its intersection with a Levenshtein automaton accepts every
word within one edit of a term, so misspelled terms are found in one pass over a word's letters.
The words around a hit decide whether it quotes or reports a term rather than uses it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.samples import labelled_texts
from lapse.llm.staging import staged

LABELLED = 50_000  # labelled documents used, in the order of a hash of their ids
CHANCE = 14.0  # minus the log of the chance that a harmless term is spread over the labels like that
LEAST_WEIGHT = 2.5  # log odds of a toxic document that a term must add
STEMS = range(4, 12)
FUZZY = 5  # shortest term that may be misspelled
MISSPELT = 0.7  # evidence of a misspelled term, as a share of the term's own
WINDOW = 4  # words on each side that can mark a hit as quoted
QUOTED = 0.2  # evidence of a quoted term, as a share of its own
KNOWN_WORDS = 500_000  # words a task remembers

# Words that report what someone else said, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says say called calls word term quote quoted wrote replied sagte sagt nannte schrieb wort "
    "dit disait appelle mot écrit dijo dice llamó palabra escribió".split())
_OPENING, _CLOSING = "\"'“„«‘", "\"'”“»’"
_OUTER = "".join(chr(x) for x in range(33, 127) if not chr(x).isalnum()) + "“”„«»‘’…–—"


def _core(word: str) -> str:
    return word.strip(_OUTER).lower()


class FuzzyTrie:
    """A term trie run together with a one-edit Levenshtein automaton.

    A state is a set of (trie node, edits used). States are built when a word first reaches them,
    so a word costs one look-up per letter and most words end after a few. A term that ends in
    ``*`` accepts any longer word and no edits.
    """

    def __init__(self, weights: dict[str, float], correct: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.long: set[int] = set()
        self.correct = correct
        for term, weight in weights.items():
            node = 0
            for letter in term.rstrip("*"):
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            (self.stem if term.endswith("*") else self.whole)[node] = weight
            if not term.endswith("*") and len(term) >= FUZZY:
                self.long.add(node)
        start = {(0, 0), *((n, 1) for n in self.children[0].values())}
        self.states: dict[frozenset, int] = {frozenset(start): 0}
        self.members = [frozenset(start)]
        self.next: list[dict[str, int]] = [{}]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            below = self.children[node]
            if letter in below:
                reached.add((below[letter], edits))
                if edits == 0:  # the term's next letter may be missing in the word
                    reached.update((n, 1) for n in self.children[below[letter]].values())
            if edits == 0:  # a letter too many, or another letter
                reached.add((node, 1))
                reached.update((n, 1) for n in below.values())
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.next.append({})
        self.next[state][letter] = self.states[key]
        return self.states[key]

    def match(self, word: str) -> tuple[float, bool]:
        """The weight of the best term that ``word`` matches (0 if none), and whether exactly."""
        state, stem, nodes = 0, 0.0, self.children
        node: int | None = 0
        for i, letter in enumerate(word):
            if node is not None:
                node = nodes[node].get(letter)
                if node in self.stem and i + 1 < len(word):
                    stem = max(stem, self.stem[node])
            state = self.next[state].get(letter, -1) if letter in self.next[state] else self._step(state, letter)
            if not self.members[state]:
                return stem, True
        exact = max(stem, self.whole.get(node, 0.0) if node is not None else 0.0)
        if exact or word in self.correct:
            return exact, True
        return max((self.whole[n] for n, edits in self.members[state] if edits and n in self.long), default=0.0), False


def _term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): documents of each label that hold a word or longer word beginning."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = {w for w in map(_core, set((text or "").split())) if w.isalpha()}
                found = words | {w[:k] + "*" for w in words for k in STEMS if k < len(w)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array([int(label == 1)] * len(found), pa.int64())], ["term", "toxic"])

    counts = (sample.mapInArrow(terms, "term string, toxic long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    return counts


def learn_terms(sample: DataFrame) -> tuple[dict[str, float], frozenset[str]]:
    """Weights of the toxic terms, and the words near them that clean texts use themselves."""
    sizes = {bool(r.label == 1): r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return {}, frozenset()
    counts = staged(_term_counts(sample), "terms")
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    # The Chernoff bound of a binomial tail keeps words out that sit in toxic texts by accident.
    n, base = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    surprise = (F.col("toxic") * F.log(F.col("toxic") / n / base)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - base))).otherwise(0.0))
    best = (counts.where("toxic > 0").withColumn("weight", weight)
            .where((F.col("weight") >= LEAST_WEIGHT) & (surprise >= CHANCE)).orderBy(F.desc("weight"), "term"))
    weights = {r.term: r.weight for r in best.collect()}  # bounded: each needs several texts of the sample
    # A beginning says nothing beyond the whole word that it always belongs to.
    heaviest: dict[str, float] = {}
    for term, w in weights.items():
        if not term.endswith("*"):
            for beginning in {term[:k] for k in STEMS}:
                heaviest[beginning] = max(w, heaviest.get(beginning, w))
    weights = {t: w for t, w in weights.items() if not (t.endswith("*") and heaviest.get(t[:-1], -np.inf) >= w - 0.01)}
    trie = FuzzyTrie(weights)

    @F.pandas_udf("boolean")
    def near(words: pd.Series) -> pd.Series:
        return words.map(lambda w: not trie.match(w)[1] and trie.match(w)[0] > 0)

    used = counts.where((F.col("clean") > 0) & ~F.col("term").endswith("*")).where(near("term"))
    return weights, frozenset(r.term for r in used.select("term").collect())  # bounded: one edit from a term


class Judge:
    """Evidence of toxicity in whole texts: the weights of all hits, less for quoted ones."""

    def __init__(self, weights: dict[str, float], correct: frozenset[str]):
        self.trie = FuzzyTrie(weights, correct)
        self.seen: dict[str, float] = {}

    def _weigh(self, word: str) -> float:
        weight, exact = self.trie.match(_core(word))
        self.seen[word] = weight if exact else MISSPELT * weight
        return self.seen[word]

    @staticmethod
    def _quoted(words: list[str], at: int) -> bool:
        before, after = words[max(0, at - WINDOW):at + 1], words[at:at + WINDOW + 1]
        opened = any(w[0] in _OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(_CLOSING) for w in after)
        return opened or any(_core(w) in REPORTING for w in before[:-1] + after[1:])

    def evidence(self, text: str | None) -> float:
        words = (text or "").split()
        if len(self.seen) > KNOWN_WORDS:
            self.seen.clear()
        for word in set(words).difference(self.seen):
            self._weigh(word)
        total = 0.0
        for at, weight in enumerate(map(self.seen.__getitem__, words)):
            if weight:
                total += weight * QUOTED if self._quoted(words, at) else weight
        return total


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over log(1 + evidence), by Newton's method with a
    small penalty, so that separable data stay finite."""
    x = np.stack([np.log1p(evidence), np.ones(len(evidence))], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (toxic - p) - 0.01 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """Scores every text between 0 and 1; 0.5 or more means toxic.

    ``labels`` has doc_id and toxic (0 or 1); at most ``labelled`` of its documents are used.
    Returns the rows and columns of ``docs`` with score (double) and predicted (int) added or
    replaced. Null, empty and term-free texts get the score of a text without evidence. Without
    labelled texts of both kinds every score is 0.
    """
    rows = docs.drop("score", "predicted")
    # Copies of one text would make all its words look like terms. Where they are labelled differently,
    # the more frequent label counts, and toxic if both are as frequent.
    label = (F.avg("label") >= 0.5).cast("int").alias("label")
    sample = staged(labelled_texts(docs, labels, "toxic", labelled).groupBy("text").agg(label), "labelled")
    weights, correct = learn_terms(sample)
    if not weights:
        return rows.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})

    def weigh(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = Judge(weights, correct)
        for texts in columns:
            yield pd.Series([judge.evidence(t) for t in texts], dtype="float64")

    weigh.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.Series]}
    evidence = F.pandas_udf(weigh, "double")
    known = sample.select(evidence("text").alias("evidence"), "label").toPandas()  # at most ``labelled`` rows
    slope, offset = _fit_curve(known.evidence.to_numpy(), (known.label == 1).to_numpy(dtype=float))
    score = 1 / (1 + F.exp(-(F.log1p(evidence("text")) * slope + offset)))
    return rows.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
