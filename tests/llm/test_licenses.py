import random
import re

from lapse.llm.licenses import RANKS, license_rules, scan_licenses

from .texts import documents, odd_texts, sentence

PHRASES = {"apache license": "apache", "mit license": "mit", "go go": "go"}


def plain_scan(text):
    """Every rule at every word, then every pair of detections compared."""
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    joined, found = f" {' '.join(words)} ", []
    for label, pattern, rank in [(v, k, 0) for k, v in PHRASES.items()] + [(r.label, r.pattern, r.rank) for r in license_rules()]:
        for m in re.finditer(f" (?=({pattern}) )", joined):
            first = joined[:m.start()].count(" ")
            found.append((first, -first - m[1].count(" "), rank, label))
    found.sort()
    return len(words), [(a, -b, rank, label) for i, (a, b, rank, label) in enumerate(found) if rank == 0 or not any(
        c <= a and d <= b and other <= rank and j < i for j, (c, d, other, _) in enumerate(found))]


def test_equals_comparing_every_detection(spark):
    rng = random.Random(2)
    notices = ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: MIT", "Released under the MIT License.",
               "under CC BY-NC 4.0", "GNU GPL v3", "https://opensource.org/licenses/MIT", "All rights reserved", "go go go",
               "see http://www.gnu.org/licenses/gpl-3.0.html", "BSD 3-Clause License", "Permission is hereby granted, free of charge, to any person obtaining a copy"]
    texts = odd_texts(rng) + notices + ["MIT license " * 500]
    texts += [" ".join(x for n in rng.sample(notices, 3) for x in (sentence(rng, 9), n)) for _ in range(30)]
    got = scan_licenses(documents(spark, texts), PHRASES).collect()
    assert {r.doc_id: (r.n_words, [tuple(d) for d in r.detections]) for r in got} == {i: plain_scan(t) for i, t in enumerate(texts)}


def test_labels_rank_and_score(spark):
    texts = ["SPDX-License-Identifier: GPL-2.0-only", "the german word mit is no license", "licensed under the mit license", None]
    rows = [r.asDict() for r in scan_licenses(documents(spark, texts), PHRASES).orderBy("doc_id").collect()]
    assert ("gpl-2", RANKS["identifier"]) in [(d.label, d["rank"]) for d in rows[0]["detections"]]
    assert [r["score"] for r in rows] == [1.0, 0.0, 0.9, 0.0]


def test_enough_rules_and_every_match_holds_its_keyword():
    rules = license_rules()
    assert len(rules) > 300
    for rule in rules:
        plain = re.sub(r"\(\?:([^()|]*)[^()]*\)\??(\{0,2\})?", r"\1", rule.pattern).replace("[0-9]", "0").replace("[cs]", "c").replace("?", "")
        assert re.fullmatch(rule.pattern, re.sub(" +", " ", plain).strip()) is None or rule.keyword.strip() in plain


def test_clashing_columns_and_no_rows(spark):
    docs = documents(spark, ["mit license"]).selectExpr("doc_id", "text", "'x' AS score", "'y' AS detections")
    row = scan_licenses(docs, PHRASES).first()
    assert row.score == 0.6 and len(row.detections) == 1
    assert scan_licenses(docs.limit(0), PHRASES).count() == 0
