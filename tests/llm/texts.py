"""Small tables of texts that the tests make up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    """Invented words, so that two texts share nothing by accident."""
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, ids=None, langs=None, sources=None):
    n = len(texts)
    ids, langs, sources = ids or range(n), langs or ["en"] * n, sources or ["a"] * n
    return spark.createDataFrame([(i, t, la, s, len(t or "")) for i, t, la, s in zip(ids, texts, langs, sources)], DOCS)


def odd_texts(rng: random.Random) -> list:
    """Null, empty, blank, one word, no letters, non-ASCII, and one very long text."""
    return [None, "", " \n\t ", "word", "12 .. !!", "Ünïcode ßtraße 日本語   x", sentence(rng, 30_000)]
