import hashlib
import random
from collections import Counter

import pytest

from lapse.llm.line_runs import LineRuns, drop_shared_lines
from lapse.llm.mixing import cyclic_weights, fill_targets, mix_sources, word_count

from .texts import documents, odd_texts, sentence


def plain_fill(sizes, weights, budget, cap):
    """Deals the budget by weight and clamps, again and again."""
    full, target = set(), {}
    while True:
        left = budget - sum(cap * sizes[s] for s in full)
        total = sum(w for s, w in weights.items() if s not in full)
        target = {s: cap * sizes[s] if s in full else left * w / total for s, w in weights.items()}
        over = {s for s, t in target.items() if s not in full and t >= cap * sizes[s]}
        if not over:
            return target
        full |= over
        if len(full) == len(sizes):
            return {s: cap * sizes[s] for s in sizes}


@pytest.mark.parametrize("share", [0.5, 1.5, 1.99, 3.0])
def test_targets_equal_repeated_clamping(spark, share):
    rng = random.Random(3)
    sizes = {f"s{i}": rng.choice([1, 10, 500, 9_000]) for i in range(30)}
    weights = {s: float(rng.randint(1, 5)) for s in sizes}
    table = spark.createDataFrame([(s, weights[s], n) for s, n in sizes.items()], "source string, weight double, source_size long")
    budget = share * sum(sizes.values())
    got = {r.source: r.target for r in fill_targets(table, budget, 2.0).collect()}
    assert got == pytest.approx(plain_fill(sizes, weights, budget, 2.0))


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(600)] + odd_texts(rng)[:6]
    docs = documents(spark, texts, sources=[rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts])
    sized = docs.withColumn("size", word_count("text"))
    mixed = mix_sources(sized, cyclic_weights(docs, (3, 1, 2)))
    rows = mixed.collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r.size and r.taken == r.copies * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(sized, cyclic_weights(docs, (3, 1, 2))).collect()))
    assert {r.source: r.weight for r in cyclic_weights(docs, (3, 1, 2)).collect()} == {"a": 3, "b": 1, "c": 2, None: 3}


def test_mixing_without_rows_or_words(spark):
    empty = documents(spark, []).withColumn("size", word_count("text"))
    assert mix_sources(empty, cyclic_weights(empty, (1,))).count() == 0
    blank = documents(spark, [None, "", ""]).withColumn("size", word_count("text"))
    assert [r.taken for r in mix_sources(blank, cyclic_weights(blank, (1,))).collect()] == [0, 0, 0]


def plain_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def test_shared_lines_go_everywhere(spark):
    rng = random.Random(6)
    shared = ["Terms apply", " terms APPLY\t", "ÄHNLICH", "ähnlich", "once only"]
    texts = ["\n".join(rng.choice([*shared, sentence(rng, 3), "", "  "]) for _ in range(rng.randint(1, 9))) for _ in range(80)] + odd_texts(rng)
    docs = documents(spark, texts, [*range(len(texts) - 2), None, None]).selectExpr("*", "7 as n_lines", "doc_id as key", "text as _old")
    counts = Counter(k for t in texts for k in {plain_key(x) for x in (t or "").split("\n")} - {""})
    expected = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[plain_key(x)] < 10]
        expected.append((text, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_shared_lines(docs, min_docs=10)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "key", "_old", "n_lines", "n_dropped"]
    assert sorted(map(str, expected)) == sorted(str((r._old, r.text, r.n_lines, r.n_dropped)) for r in got.collect())
    assert drop_shared_lines(documents(spark, [])).count() == 0


def test_runs_are_compacted_by_level(spark):
    runs, total = LineRuns(spark), Counter()
    for i in range(6):
        keys = [hashlib.md5(str(k % (i + 2)).encode()).digest() for k in range(20)]
        total.update(keys)
        runs.add(spark.createDataFrame([(k,) for k in keys], "key binary"), min_docs=1_000)
    assert [len(level) for level in runs.levels] == [2, 1]
    for least in (1, 10, 30):
        assert {bytes(r.key) for r in runs.frequent(least).collect()} == {k for k, n in total.items() if n >= least}
