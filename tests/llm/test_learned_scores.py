import random

import numpy as np
import pyarrow as pa
import pytest

from lapse.llm.importance import resample, top_threshold
from lapse.llm.languages import code_lengths, fit_languages, identify_languages
from lapse.llm.toxicity import FuzzyTrie, learn_terms, score_toxicity

from .texts import documents, odd_texts, sentence

SPELLING = {"aa": "aeiou", "bb": "iu"}


def in_language(rng, name, words):
    return " ".join("".join(rng.choice("bdfgklmn") + rng.choice(SPELLING[name]) for _ in range(3)) for _ in range(words))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    names = [rng.choice(["aa", "bb"]) for _ in range(400)]
    docs = documents(spark, [in_language(rng, n, 15) for n in names], langs=names)
    unseen = documents(spark, [in_language(rng, n, 15) for n in names] + odd_texts(rng), langs=[*names, *[None] * 7])
    rows = identify_languages(unseen, docs).orderBy("doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows[:400]]) > 0.97
    assert [r.lang_pred == "und" for r in rows[400:]] == [True, True, True, False, True, False, False]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify_languages(unseen, docs.limit(0)).collect()} == {"und"}


def test_code_lengths_are_those_of_a_distribution(spark):
    rng = random.Random(2)
    model = fit_languages(documents(spark, [in_language(rng, "aa", 20) for _ in range(60)], langs=["aa"] * 60))
    size = len(model.bits) // (int(model.contexts.max()) + 1)
    assert np.exp2(-model.bits.reshape(-1, size).astype(float)).sum(1) == pytest.approx(1, abs=1e-4)
    both = code_lengths(pa.array(["baba", "", "gugu mi"]), model)
    assert both[:, 0] == pytest.approx([code_lengths(pa.array([t]), model)[0, 0] for t in ("baba", "", "gugu mi")])


def distance_at_most_one(a, b):
    rows = {a} | {a[:i] + a[i + 1:] for i in range(len(a))}
    return b in rows or any(b[:i] + b[i + 1:] in rows | {a} for i in range(len(b))) and abs(len(a) - len(b)) <= 1 and (
        len(a) != len(b) or sum(x != y for x, y in zip(a, b)) <= 1)


def test_trie_accepts_exactly_one_edit():
    terms = {"abcab": 1.0, "bbcba": 2.0, "cacacab": 3.0}
    trie, rng = FuzzyTrie(terms), random.Random(3)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(3, 8))) for _ in range(3_000)} | set(terms)
    for word in words:
        near = max((w for t, w in terms.items() if distance_at_most_one(t, word)), default=0)
        assert trie.match(word)[0] == (terms.get(word) or near), word
    stems = FuzzyTrie({"bad*": 1.5})
    assert [stems.match(w)[0] for w in ("bad", "badly", "bax", "abadly")] == [0, 1.5, 0, 0]


def test_rare_terms_are_learned_beside_many_frequent_ones(spark):
    """The terms are made up for the test."""
    rng = random.Random(14)
    frequent = {"".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(7)) for _ in range(300)}
    toxic = [" ".join(sorted(frequent)) + " zyxwv" * (i % 2) for i in range(60)]
    sample = spark.createDataFrame([(t, 1) for t in toxic] + [("harmless words", 0)] * 60, "text string, label int")
    weights, _ = learn_terms(sample)
    assert frequent | {"zyxwv"} <= set(weights)


def test_toxicity_finds_misspelt_terms_and_spares_quotations(spark):
    """The terms are made up for the test."""
    rng = random.Random(4)
    terms, toxic, texts = ["zorglub", "quaxler"], [], []
    for _ in range(600):
        toxic.append(int(rng.random() < 0.2))
        words = sentence(rng, 40).split()
        if toxic[-1]:
            words[rng.randrange(40)] = rng.choice(terms)
            words[rng.randrange(40)] = rng.choice(terms)
        texts.append(" ".join(words))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    probes = ["you zorglub , you quaxler", "you zorglb and qaxler", 'they called me a "zorglub" once', "you are kind", *odd_texts(rng)]
    docs = documents(spark, texts + probes)
    rows = score_toxicity(docs, labels).orderBy("doc_id").collect()
    assert np.mean([r.predicted == t for r, t in zip(rows, toxic)]) > 0.97
    clear, misspelt, quoted, kind, *odd = (r.score for r in rows[600:])
    assert clear > misspelt > 0.5 > quoted and quoted > kind
    assert all(s == kind for s in odd[:6]) and len(rows) == len(texts) + len(probes)
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_importance_drops_junk_and_keeps_the_rest(spark):
    rng = random.Random(5)
    common = "the of and to in that it was".split()
    good = [" ".join(rng.choice([rng.choice(common), sentence(rng, 1)]) for _ in range(100)) for _ in range(500)]
    junk = [" | ".join(sentence(rng, 1) + "$$" for _ in range(100)) for _ in range(80)]
    texts = [*good, *junk, *odd_texts(rng)]
    labels = spark.createDataFrame([(i, int(i < 500)) for i in range(0, 580, 3)], "doc_id long, quality int")
    rows = resample(documents(spark, texts), labels).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    assert np.mean([r.kept for r in rows[:500]]) > 0.99 and not any(r.kept for r in rows[500:580])
    assert all(r.kept and r.importance == 0 for r in rows[580:583])
    assert all(r.kept for r in resample(documents(spark, texts), labels.limit(0)).collect())


def test_top_threshold_is_the_kth_value(spark):
    rng = random.Random(6)
    draws = [round(rng.gauss(0, 3), 2) for _ in range(5_000)]
    table = spark.createDataFrame([(x,) for x in draws], "draw double")
    for k in (1, 7, 2_500, 4_999):
        assert top_threshold(table, k) == sorted(draws, reverse=True)[k - 1]


def test_copies_with_different_labels_count_by_majority(spark):
    # Made-up texts; three of four copies of each hold its true label.
    texts = [f"harmless words number{i}" + " zorglub quaxler" * (i % 2) for i in range(80)]
    docs = spark.createDataFrame([(4 * i + c, t) for i, t in enumerate(texts) for c in range(4)], "doc_id long, text string")
    labels = spark.createDataFrame([(4 * i + c, (i + (c == i % 4)) % 2) for i in range(80) for c in range(4)], "doc_id long, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert all(r.predicted == r.doc_id // 4 % 2 for r in rows)
    again = score_toxicity(docs.orderBy("text").repartition(7), labels).collect()
    assert {r.doc_id: round(r.score, 9) for r in again} == {r.doc_id: round(r.score, 9) for r in rows}
