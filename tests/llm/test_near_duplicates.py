import random
import re

import numpy as np
import pyarrow as pa

from lapse.llm.components import connected_components
from lapse.llm.hashing import shingle_sets, word_hashes
from lapse.llm.near_duplicates import near_duplicates

from .texts import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, k):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_groups(rows, k, percent):
    """Every pair compared; returns the smallest id of each row's group."""
    sets = [plain_set(t, k) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return {doc_id: (len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)}


def edited(rng, text, changes):
    words = text.split()
    for at in rng.sample(range(len(words)), changes):
        words[at] = sentence(rng, 1) + "x"
    return " ".join(words)


def test_groups_equal_comparing_every_pair(spark):
    rng = random.Random(5)
    texts = odd_texts(rng)
    for size in (5, 9, 40, 200):
        base = sentence(rng, size)
        texts += [base, base.upper(), base] + [edited(rng, base, max(1, size // 50) + i % 3) for i in range(25)]
    ids = rng.sample(range(10_000), len(texts))
    for k in (4, 5):
        expected = plain_groups(list(zip(ids, texts)), k, 80)
        got = near_duplicates(documents(spark, texts, ids), words=k).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "one two three four five six"
    rows = near_duplicates(documents(spark, [text, text, text, None, "x y"], [3, 3, None, None, 4])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [
        ("3", "3", True), ("3", "3", True), ("4", "4", True), ("None", "3", False), ("None", "None", True)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_words_are_cut_at_ascii_space_only():
    texts = ["a b c", "", None, "c\x0bA", "a c"]
    hashes, bounds = word_hashes(pa.array(texts), lower=True)
    assert np.diff(bounds).tolist() == [2, 0, 0, 2, 2]
    assert hashes[1] == hashes[2] == hashes[5] and hashes[3] == hashes[4]
    assert [len(s) for s in shingle_sets(pa.array(texts), 2)] == [1, 0, 0, 1, 1]


def test_components_of_paths_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 202), (202, 200), (None, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}
