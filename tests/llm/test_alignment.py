import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lapse.llm.alignment import Vocabularies, align_tokenizers

from .texts import documents, odd_texts, sentence

# Made-up texts with white space of all kinds, signs, and characters that one vocabulary changes.
SPACED = ["two  spaces   here ", " leads", "ends\n", "a\nb\t c \r\n d;\r\n e", "tab\t", "wide　space  x", "it's we'll 12,5% (a)b",
          "a<|endoftext|>b<s>", "signs ▁ are changed", "▁", "the the the", "the the the", "x" * 3_000, "  \n "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain_alignment(first, second, bytes_a, bytes_b, text):
    """Looks at every byte of the text: the links, and the groups as lists of ids."""
    a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
    if not a or b"".join(bytes_b[i] for i in b) != (" " + text).encode():
        return 0, 0, [], []
    owners = zip((i for i, x in enumerate(a) for _ in bytes_a[x]), (i for i, x in enumerate(b) for _ in bytes_b[x]))
    links, groups = list(dict.fromkeys(owners)), []
    for i, (x, y) in enumerate(links):
        if i == 0 or (x != links[i - 1][0] and y != links[i - 1][1]):
            groups.append(([], []))
        for ids, all_ids, at, before in zip(groups[-1], (a, b), (x, y), links[i - 1] if i else (-1, -1)):
            if at != before:
                ids.append(all_ids[at])
    return len(a), len(b), [(a[x], b[y]) for x, y in links], groups


@pytest.mark.parametrize("pairs_at_once", [10**6, 200])
def test_equals_walking_along_the_tokens(spark, folder, pairs_at_once):
    rng = random.Random(4)
    texts = odd_texts(rng) + SPACED + [sentence(rng, rng.randint(1, 200)) + rng.choice(["", ".", " "]) for _ in range(40)]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        known = Vocabularies(ranks.read(), model.read())
    plain = [plain_alignment(first, known.b, known.bytes_a, known.bytes_b, text) for text in texts]
    counts, best = Counter(link for row in plain for link in row[2]), {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = [(i, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                 ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups))
                for i, (n_a, n_b, links, groups) in enumerate(plain)]
    got = align_tokenizers(documents(spark, texts).repartition(3), pairs_at_once=pairs_at_once)
    assert sorted(map(tuple, got.collect())) == expected
    assert expected[texts.index("signs ▁ are changed")][1:] == (0, 0, 0, 0, 0, 0, "")


def test_no_rows_and_rows_without_an_id(spark, folder):
    assert align_tokenizers(documents(spark, [])).count() == 0
    rows = align_tokenizers(documents(spark, ["one two", "one two", None], [None, 5, 5])).collect()
    assert sorted((str(r.doc_id), r.n_a, r.count_sum) for r in rows) == [("5", 0, 0), ("5", 2, 4), ("None", 2, 4)]
