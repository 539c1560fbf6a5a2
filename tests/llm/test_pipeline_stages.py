import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, keep_one_of_each, mix, pack, remove_shared_lines, run, select_quality

from .texts import documents, sentence


def test_one_of_many_copies_survives(spark):
    rng = random.Random(12)
    copied = "\n".join(sentence(rng, 20) for _ in range(4))
    articles = [sentence(rng, 30) for _ in range(12)]
    docs = documents(spark, [copied] * 12 + [f"Terms apply\n{x}" for x in articles] + [None, " \n"])
    cleaned = remove_shared_lines(spark, docs, "")
    assert cleaned.columns == docs.columns
    assert sorted((r.text, r.n_chars) for r in cleaned.collect()) == sorted((x, len(x)) for x in [copied] * 12 + articles)
    assert sorted(r.text for r in keep_one_of_each(spark, cleaned, "").collect()) == sorted([copied, *articles])


def test_near_copies_leave_one_whole_text(spark):
    rng = random.Random(13)
    lines = [sentence(rng, 12) for _ in range(34)]
    copies = ["\n".join(sentence(rng, 12) if i == k else line for i, line in enumerate(lines)) for k in range(12)]
    cleaned = remove_shared_lines(spark, documents(spark, copies), "")
    kept = [r.text for r in keep_one_of_each(spark, cleaned, "").collect()]
    assert len(kept) == 1 and kept[0] in copies


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Made-up good prose of shared words, and junk of signs, with labels for half of each."""
    rng = random.Random(14)
    words = sentence(rng, 300).split()
    good = [" ".join(rng.choices(words, k=120)) for _ in range(120)]
    signs = ["".join(rng.choices("#*$%&|<>", k=5)) for _ in range(20)]
    junk = [" ".join(rng.choices(signs, k=120)) for _ in range(40)]
    texts, folder = good + junk, tmp_path_factory.mktemp("corpus")
    ids = list(range(len(texts)))
    pq.write_table(pa.table({"doc_id": ids, "text": texts, "lang": ["en"] * len(ids), "source": [f"s{i % 3}" for i in ids],
                             "n_chars": [len(t) for t in texts]}), folder / "documents.parquet")
    half = ids[::2]
    pq.write_table(pa.table({"doc_id": half, "quality": [int(i < 120) for i in half], "toxic": [0] * len(half)}), folder / "labels.parquet")
    return str(folder)


def test_quality_keeps_clean_texts(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = select_quality(spark, docs, corpus)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len([i for i in ids if i < 120]) >= 115 and len([i for i in ids if i >= 120]) <= 5


def test_mixing_repeats_whole_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    mixed = mix(spark, docs, corpus)
    times = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and max(times.values()) == 2
    assert abs(mixed.count() / docs.count() - 1.5) < 0.05


def test_all_stages_run_in_a_row(spark, corpus):
    assert [name for name, _ in STAGES] == ["quality", "shared-lines", "near-duplicates", "mixture", "packing"]
    pieces = run(spark, corpus)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= set(range(160)) and pieces.count() > 100
    assert pack(spark, spark.read.parquet(f"{corpus}/documents.parquet").limit(0), corpus).count() == 0
