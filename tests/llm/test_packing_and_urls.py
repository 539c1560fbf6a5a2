import os
import random
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapse.llm.packing import WINDOWS, TierPacker, WordEncoder, pack_documents
from lapse.llm.url_filter import judge_urls, term_hits

from .texts import documents, odd_texts, sentence


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_an_exact_round_trip(spark, vocabulary):
    rng = random.Random(8)
    texts = [sentence(rng, rng.choice([1, 5, 80, 300, 3_000])) + rng.choice(["", ".", "!!"]) for _ in range(150)] + odd_texts(rng)
    texts += ["It's DON'T we'll x's", "a<|endoftext|>b", "İSTANBUL ΑΣ é ﬁ 12,5%", "same", "same"]
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = pack_documents(documents(spark, texts).repartition(3), vocabulary).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
    short = 0
    for _, members in groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        members = list(members)
        assert [p.offset for p in members] == np.cumsum([0, *[p.length for p in members[:-1]]]).tolist()
        short += sum(p.length for p in members) not in WINDOWS
    assert short <= 3


def test_step_groups_hold_equal_tokens():
    packer, rng = TierPacker(0, step=4096), random.Random(1)
    for i in range(3_000):
        packer.add(i, bytes(4 * rng.choice([20, 90, 300, 900, 5_000])))
    packer.pack(last=True)
    sizes = {}
    for row in packer.ready:
        sizes[row[8]] = sizes.get(row[8], 0) + row[2]
    assert max(sizes.values()) == 4096 and sum(s != 4096 for s in sizes.values()) <= len(WINDOWS) + 1


def test_remembered_words_are_forgotten_safely(vocabulary, monkeypatch):
    monkeypatch.setattr("lapse.llm.packing.CACHED", 5)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    first = encoder.encode(["one two three four", "five six"])
    encoder.encode(["seven eight nine ten"])
    assert encoder.encode(["one two three four", "five six"]) == first


def test_plain_words_are_encoded_as_one_text(vocabulary):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.results = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.results += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    texts = ["unquestionably zzyzxq, a straße", "one Two (3) three!", "", "...", " \t", "a<|endoftext|>B <|ENDOFTEXT|>"]
    expected = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(definition)
    encoder.plain = Counted(encoder.plain)
    assert encoder.encode(texts) == expected
    assert encoder.plain.results == 1
    # A vocabulary that doesn't mark where words end gives the same ids.
    encoder = WordEncoder(definition)
    encoder.last[:] = False
    assert encoder.encode(texts) == expected


def test_urls(spark):
    rules = (("allow", "com/"), ("block", "site.com/en/"), ("allow", "www.site.com/en/"))
    urls = {
        "http://x.COM/poker": ("x.com", "/poker", "com/", "allow"),
        "http://a.site.com/en/1?q=/fr/": ("a.site.com", "/en/1", "site.com/en/", "block"),
        "http://www.site.com/en/": ("www.site.com", "/en/", "www.site.com/en/", "allow"),
        "http://notsite.org/en/": ("notsite.org", "/en/", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "ftp://big-casino.org#top": ("big-casino.org", "", None, "block"),
        "http://free.org/pills": ("free.org", "/pills", None, "block"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "http://essex.org/sussex/adopt": ("essex.org", "/sussex/adopt", None, "allow"),
        "http://site.org/search?q=porn": ("site.org", "/search", None, "block"),
        "http://site.org/a?q=free%20pills#top": ("site.org", "/a", None, "block"),
        "http://site.org/a#poker": ("site.org", "/a", None, "block"),
        "http://free.org/a?ref=x": ("free.org", "/a", None, "allow"),
        "http://free.org/x": ("free.org", "/x", None, "block"),
        "casino-win.example.com/en/1": ("", "", None, "block"),
        "site.org/en/1": ("", "", None, "allow"),
        "mailto:free-casino": ("", "", None, "block"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept", 1) for u in urls] * 2, "url string, other string, host int")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == urls[row.url] and row.other == "kept"
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert term_hits("http://casino-1.org/freedom/free/free/adult") == (1, 2)


def test_ordinary_urls_are_allowed_and_joined_names_found():
    # Addresses made up for the test.
    ordinary = ["http://gnu.org/download/free", "http://clinic.org/time-slots", "http://blog.org/how-to-avoid-phishing",
                "http://specialist.org/", "http://shop.org/deals/cash-back?ref=x", "http://town.org/farm/track", "http://x.com/adults",
                "http://news.org/a-history-of-roulette", "", "://", "http://"]
    suspicious = ["http://bestcasinos.org/", "casino-win.example.com/en/1", "http://site.org/search?q=porn", "https://spam-farm.org/a",
                  "http://a.org/adult/dating", "http://a.org/%70orn", "http://blog.org/roulette/betting", "http://cheap-pills.org/"]
    assert [u for u in ordinary if (hits := term_hits(u))[0] or hits[1] > 1] == []
    assert [u for u in suspicious if not (hits := term_hits(u))[0] and hits[1] < 2] == []


def test_encoder_returns_the_memory_of_its_words(vocabulary):
    """An idle worker that kept it would burden every later job."""
    with open(vocabulary, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())

    def megabytes():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20

    before = megabytes()
    for start in range(0, 300_000, 10_000):  # made-up words
        encoder.encode([" ".join(f"w{i:x}q{i * 7919:x}" for i in range(start + j, start + j + 100)) for j in range(0, 10_000, 100)])
    grown = megabytes() - before
    encoder.forget()
    kept = megabytes() - before
    assert not encoder.known and kept < grown / 2
