import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lapse.llm.fingerprints import BLOCK, edited_paragraphs, fingerprint, first_edit, likeness, merkle_tree
from lapse.llm.quality_rules import References, apply_quality_rules

from .texts import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    common = "the of and to in that it was".split()
    clean = [" ".join(rng.choice([rng.choice(common), sentence(rng, 1)]) for _ in range(rng.randint(60, 400))) for _ in range(150)]
    signs = [" ".join(w + "###" for w in t.split()) for t in clean[:10]]
    shouted = [" ".join(w.upper() + "!!" for w in t.split()) for t in clean[:10]]
    repeated = ["a b c d\n" * 30, "x x x y z x y z", *odd_texts(rng)[:6]]
    texts = [*clean, *signs, *shouted, *repeated]
    docs = documents(spark, texts).withColumn("kept", F.lit("clash"))
    rows = apply_quality_rules(docs, References(docs)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(text)
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert row.source == "a"
    assert all(r.kept for r in rows[:150]) and not any(r.kept for r in rows[150:])
    assert apply_quality_rules(docs.limit(0), References(docs.limit(0))).count() == 0


def test_long_texts_without_common_words_are_dropped(spark):
    rng = random.Random(13)

    def words(n, syllables):
        return ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(syllables)) for _ in range(n)]

    # A made-up language whose 48 commonest words are 28% of its texts, and made-up texts without them.
    common = words(48, 2)
    known = [" ".join(rng.choice(common) if rng.random() < 0.28 else w for w in words(n, 4)) for n in [60, 150, 300, 900] * 40]
    unknown = [" ".join(words(n, 4)) for n in [250, 400, 900, 3_000] * 5]
    references = References(documents(spark, known))
    rows = apply_quality_rules(documents(spark, known + unknown), references).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [True] * len(known) + [False] * len(unknown)


def test_equal_roots_mean_equal_texts_and_branches_locate_edits(spark):
    rng = random.Random(9)
    base = "\n".join(sentence(rng, 20) for _ in range(6)) + "\n\n" + sentence(rng, 9)
    changed = base.replace("\n", "\nnew ", 1)
    texts = [base, base, changed, base + " ", base.replace("\n\n", "\n"), *odd_texts(rng), ""]
    docs = documents(spark, texts).withColumn("tree", merkle_tree("text"))
    pairs = docs.crossJoin(docs.where("doc_id = 0").select(F.col("tree").alias("base")))
    rows = pairs.select("text", fingerprint(F.col("tree")).alias("print"), likeness(F.col("tree"), F.col("base")).alias("near"),
                        edited_paragraphs(F.col("tree"), F.col("base")).alias("edits")).collect()
    assert len({r.print for r in rows}) == len({r.text or "" for r in rows})
    by_text = {r.text: r for r in rows}
    assert by_text[base].near == 1 and by_text[base].edits == []
    assert by_text[changed].edits == [1] and 0.7 < by_text[changed].near < 1
    assert by_text[""].near == by_text["word"].near == 0


def test_an_inserted_word_leaves_most_blocks_alike(spark):
    rng = random.Random(4)
    line = sentence(rng, 800)
    texts = [line, "inserted " + line, line + "\nmore", "a  b" * 40 + " ", "word " * 40, "x" * 50_000]
    trees = documents(spark, texts).select("doc_id", "text", merkle_tree("text").alias("tree"))
    base = trees.where("doc_id = 0").select(F.col("tree").alias("base"))
    rows = trees.crossJoin(base).select("doc_id", likeness(F.col("tree"), F.col("base")).alias("near"),
                                        first_edit(F.col("tree"), F.col("base")).alias("edit")).orderBy("doc_id").collect()
    assert rows[1].near > 0.9 and rows[2].near > 0.9
    assert [r.edit for r in rows[:3]] == [None, 0, 1]
    # Blocks leave out no character.
    joined = trees.select("text", F.array_join(F.regexp_extract_all("text", F.lit(BLOCK), F.lit(0)), "").alias("joined"))
    assert all(r.text == r.joined for r in joined.where("doc_id != 2").collect())
