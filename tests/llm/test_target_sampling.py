import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lapse.llm.target_sampling import WordDictionary, draw_like, joined_crc

from .texts import documents, odd_texts, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest, buckets):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_draw(rows, target, longest, buckets=500, percent=25, least=5):
    found = [(i, *plain_features(t, longest, buckets)) for i, t in rows]
    raw, wanted = Counter(b for r in found for b in r[2]), Counter(b for t in target for b in plain_features(t, longest, buckets)[1])
    s_all, t_all = sum(raw.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((raw[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    scored = []
    for doc_id, n_words, features in found:
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"9:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in scored if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return [(*r[:4], rank.get(r[0])) for r in scored]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_spelling_out_every_run(spark, longest):
    rng = random.Random(3)
    texts = odd_texts(rng) + ["A-b_c A.B", "x\x00y É É"] + [sentence(rng, rng.randint(1, 90)) for _ in range(150)]
    target = [sentence(rng, 40) for _ in range(10)] + [None]
    got = draw_like(documents(spark, texts).repartition(3), documents(spark, target), 25, longest, 500, 5, 9)
    assert sorted(map(tuple, got.collect())) == plain_draw(list(enumerate(texts)), target, longest)


def test_likeness_decides_who_is_drawn(spark):
    rng = random.Random(6)
    words = sentence(rng, 20).split()
    target = [" ".join(rng.choices(words, k=60)) for _ in range(200)]
    like = [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    got = draw_like(documents(spark, like + [sentence(rng, 60) for _ in range(270)]), documents(spark, target), percent=10).collect()
    assert sum(r.doc_id < 30 for r in got if r.rank) > 20


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = documents(spark, ["a b c"] * 4, [1, 1, None, None])
    assert sorted(r["rank"] for r in draw_like(docs, docs, percent=100, least_words=1).collect()) == [1, 2, 3, 4]
    assert draw_like(docs.limit(0), docs).count() == 0 and draw_like(docs, docs.limit(0)).count() == 4


def test_dictionary_learns_without_changing_payloads():
    words, plain = WordDictionary(limit=6), ["One two two", None, "", "ñu tWo 7", "two"]
    expected = [w.encode() for w in "one two two ñu two 7 two".split()]
    for _ in range(4):
        crc, size, n_words = words.payloads(plain)
        assert crc.tolist() == [zlib.crc32(w) for w in expected] and size.tolist() == list(map(len, expected))
        assert n_words.tolist() == [3, 0, 0, 3, 1]
    assert len(words.automaton) >= 4


def test_joined_crc():
    parts = [(b"", b"x"), (b"ab", b"cdefg"), (b"q" * 70_000, b"z" * 99_999), (b"1", b"")]
    crc = [np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in (0, 1)]
    got = joined_crc(*crc, np.array([len(p[1]) for p in parts]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]
