"""Rule-based quality filtering by distribution divergence, in DataFrame expressions only.

A text's histogram of character classes and its histogram of common words are compared with
those of whole languages by Jensen-Shannon distance. Words are counted in hash bins; the heaviest
bins of a language stand for its common words and all others form one bin, so a reference is a
short list of shares whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.staging import WORD

BINS = 1 << 14
COMMON = 48  # word bins of a language that count as common words
LEAST_WORDS = 50  # shorter texts have no stable histogram
MAX_REPEATED = 50  # percent of the words that may stand in repeated runs of three
SYMBOLS = r"[#*$%&|<>]"
CLASSES = ("upper", "digit", "sign", "other")
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.3  # for endless texts; one without any common word is about 0.4 away
SHORT_TEXT = 10.0  # a text of n words may be SHORT_TEXT / n further away, as few words make a rough histogram


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that stand in a run of three that the text holds twice or more."""
    runs = F.transform(F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))

    def in_repeats(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        repeated = _with(ordered, lambda o: F.filter(o, lambda x, i: (F.get(o, i + 1)["run"] == x["run"]) | (F.get(o, i - 1)["run"] == x["run"])))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    # Most texts repeat no run, which is cheaper to see than where the repeats are.
    return _with(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(in_repeats(r)))


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, though the body uses it several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """Adds the words of ``text`` as ``_words`` and all counts that the rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    rows = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    return rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "upper": _count(text, r"\p{Lu}"),
        "digit": _count(text, r"\d"),
        "sign": _count(text, r"[\p{P}\p{S}]"),
        "other": F.length(text) - F.col("upper") - F.col("digit") - F.col("sign"),
    })


def _bin(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BINS)).cast("int")


class References:
    """Shares of character classes and common words per language, from all texts."""

    def __init__(self, docs: DataFrame, label: str = "lang"):
        texts = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).alias("label"), "text")
        words = texts.select("label", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
        # At most BINS rows per language.
        counted = words.groupBy("label", _bin(F.col("word")).alias("bin")).count().collect()
        by_label: dict[str, dict[int, int]] = {}
        for label_value, at, n in counted:
            by_label.setdefault(label_value, {})[at] = n
        common = {name: sorted(bins, key=lambda b: (-bins[b], b))[:COMMON] for name, bins in by_label.items()}
        slots = {at: i + 1 for i, at in enumerate(sorted({b for bins in common.values() for b in bins}))}
        self.slot_of_bin = [slots.get(b, 0) for b in range(BINS)]
        self.words = {}
        for name, bins in by_label.items():
            total = sum(bins.values())
            shares = [0.0] * (len(slots) + 1)
            for at, n in bins.items():
                shares[slots.get(at, 0)] += n / total
            self.words[name] = shares
        sums = measured(texts).groupBy("label").agg(*[F.sum(c).alias(c) for c in CLASSES]).collect()
        self.classes = {r.label: [r[c] / max(1, sum(r[k] for k in CLASSES)) for c in CLASSES] for r in sums}


def _numbers(values: list, kind: str) -> Column:
    """An array constant; spelled as text because thousands of literals make a slow plan."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def _distance(bins: list[tuple[Column, float]]) -> Column:
    """The Jensen-Shannon distance of two short histograms given bin by bin."""
    total = F.lit(1.0)
    for p, q in bins:
        both = p + F.lit(q)
        total = total + F.when(p > 0, p * F.log2(p) / 2).otherwise(0.0) + F.lit(_entropy(q) / 2) - F.when(both > 0, both * F.log2(both) / 2).otherwise(0.0)
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def _entropy(q: float) -> float:
    return q * math.log2(q) if q > 0 else 0.0


def _nearest(counts: Column, references: list[list[float]]) -> Column:
    """The smallest distance between the words of a text, given as (slot, share) of its non-empty
    slots, and the references. Slots that a text doesn't fill add half their share."""
    own = F.aggregate(counts, F.lit(1.0), lambda total, x: total + x["share"] * F.log2(x["share"]) / 2)
    common = []
    for shares in references:
        q, entropy = _numbers(shares, "double"), _numbers([_entropy(x) for x in shares], "double")
        sums = F.transform(counts, lambda x: F.struct((x["share"] + F.get(q, x["slot"])).alias("both"), F.get(entropy, x["slot"]).alias("own")))
        common.append(F.aggregate(sums, F.lit(0.0), lambda total, x: total + (x["own"] - x["both"] * F.log2(x["both"])) / 2))
    return F.sqrt(F.greatest(own + _least(common), F.lit(0.0)))


def _least(columns: list[Column]) -> Column:
    return F.least(*columns) if len(columns) > 1 else columns[0]


def _slot_shares(words: Column, slot_of_bin: Column) -> Column:
    ordered = F.sort_array(F.transform(words, lambda w: F.get(slot_of_bin, _bin(w))))

    def shares(slots: Column) -> Column:
        starts = F.filter(F.transform(slots, lambda x, i: F.when((i == 0) | (F.get(slots, i - 1) != x), i).otherwise(-1)), lambda i: i >= 0)
        return _with(starts, lambda s: F.transform(s, lambda at, i: F.struct(
            F.get(slots, at).alias("slot"), ((F.coalesce(F.get(s, i + 1), F.size(slots)) - at) / F.size(slots)).alias("share"))))

    return _with(ordered, shares)


def apply_quality_rules(docs: DataFrame, references: References) -> DataFrame:
    """Keeps texts that look like some known language.

    Returns the rows and columns of ``docs`` with n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance and kept added or replaced. The
    distances are those to the nearest language, whatever the text's own label says; the longer a
    text, the nearer its words must be. A text with
    fewer than 50 words (null and empty ones have none), or half of its words in repeated runs,
    fails the base rules and has no distances. Without references only the base rules apply.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"]
    rows = measured(docs.select(F.struct("*").alias("_doc"), "text")).withColumn("n_repeat_words", _repeated_words(F.col("_words")).cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    near = {"class_distance": F.lit(None).cast("double"), "word_distance": F.lit(None).cast("double")}
    if references.words:
        size = F.greatest(F.length("text"), F.lit(1))
        classes = _least([_distance([(F.col(c) / size, q) for c, q in zip(CLASSES, shares)]) for shares in references.classes.values()])
        slots = _slot_shares(F.col("_words"), _numbers(references.slot_of_bin, "int"))
        words = _with(slots, lambda s: _nearest(s, list(references.words.values())))
        # A factor rather than a condition around them: constants in a conditional branch aren't folded.
        measurable = F.when(~F.col("base_failed"), 1.0)
        near = {"class_distance": classes * measurable, "word_distance": words * measurable}
    rows = rows.withColumns(near)
    max_word_distance = F.lit(MAX_WORD_DISTANCE) + F.lit(SHORT_TEXT) / F.greatest("n_words", F.lit(LEAST_WORDS))
    close = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    rows = rows.withColumn("kept", ~F.col("base_failed") & close)
    return rows.select(*[F.col("_doc").getField(c).alias(c) for c in docs.columns if c not in added], *added)
