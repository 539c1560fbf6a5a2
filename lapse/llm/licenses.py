"""Finding licence notices in texts with ordered signature rules, in DataFrame expressions only.

A text is reduced to its lower-cased words, one space apart. A rule is a pattern over these words with
a keyword that every match holds, so most texts never meet most patterns. Rules are ranked by how much
they prove, and a detection goes when one that proves at least as much covers all of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``rank`` 0 is a fixed phrase, whose detections always stay; higher ranks prove less."""

    label: str
    keyword: str
    pattern: str
    rank: int


# Licence, keyword, how its name is written, versions, and the words of its address.
LICENSES = (
    ("agpl", "affero", "(?:gnu )?affero general public license", "3", "gnu org licenses agpl"),
    ("agpl", "agpl", "(?:gnu )?agpl", "3", ""),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public license", "2 3", "gnu org licenses lgpl"),
    ("lgpl", "library general", "(?:gnu )?library general public license", "2", ""),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2 3", ""),
    ("gpl", "general public", "(?:gnu )?general public license", "1 2 3", "gnu org licenses gpl"),
    ("gpl", " gpl", "(?:gnu )?gpl", "1 2 3", ""),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license", "1", "gnu org licenses fdl"),
    ("apache", "apache", "apache(?: software)? license", "1 2", "apache org licenses license"),
    ("mit", " mit license", "mit license", "", "opensource org licenses mit"),
    ("bsd", " bsd ", "(?:new |modified |simplified )?bsd(?: style)? license", "", "opensource org licenses bsd license"),
    ("bsd-2-clause", " bsd ", "(?:bsd 2 clause|2 clause bsd)(?: license)?", "", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", " bsd ", "(?:bsd 3 clause|3 clause bsd)(?: license)?", "", "opensource org licenses bsd 3 clause"),
    ("isc", " isc license", "isc license", "", "opensource org licenses isc"),
    ("mpl", "mozilla", "mozilla public license", "1 2", "mozilla org mpl"),
    ("epl", "eclipse", "eclipse public license", "1 2", "eclipse org legal epl"),
    ("edl", "eclipse", "eclipse distribution license", "1", "eclipse org org documents edl"),
    ("eupl", "european union", "european union public licen[cs]e", "1", "joinup ec europa eu page eupl"),
    ("cddl", "common development", "common development and distribution license", "1", "opensource org licenses cddl"),
    ("cpl", "common public", "common public license", "1", "opensource org licenses cpl"),
    ("artistic", "artistic license", "(?:perl )?artistic license", "1 2", "opensource org licenses artistic license"),
    ("boost", "boost software", "boost software license", "1", "boost org license"),
    ("zlib", "zlib", "zlib(?: libpng)? license", "", "opensource org licenses zlib"),
    ("unlicense", "unlicense", "the unlicense", "", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl", "2", "wtfpl net"),
    ("python", "python software", "python software foundation license", "2", "docs python org 3 license"),
    ("php", " php license", "php license", "3", "php net license"),
    ("ofl", "open font", "(?:sil )?open font license", "1", "scripts sil org ofl"),
    ("odbl", "open database", "open database license", "1", "opendatacommons org licenses odbl"),
    ("odc-by", "open data commons", "open data commons attribution license", "1", "opendatacommons org licenses by"),
    ("ms-pl", "microsoft public", "microsoft public license", "", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license", "", "opensource org licenses ms rl"),
    ("cc0", " cc0 ", "cc0(?: 1 0)?(?: universal)?", "", "creativecommons org publicdomain zero"),
    ("cc-by", "attribution", "(?:creative commons )attribution(?: license)?", "1 2 3 4", "creativecommons org licenses by"),
    ("cc-by", " cc by ", "cc by", "1 2 3 4", ""),
    *((f"cc-by-{short.replace(' ', '-')}", f" cc by {short} ", f"cc by {short}", "1 2 3 4", f"creativecommons org licenses by {short}")
      for short in ("sa", "nc", "nd", "nc sa", "nc nd")),
)

# What is written around a licence's name, and how much that proves.
GRANT = "(?:licensed|released|distributed|published|available|provided|covered|governed|redistribute it) (?:under|by)(?: the)?(?: terms of)?(?: the| a)? "
RANKS = {"phrase": 0, "identifier": 1, "grant": 2, "address": 3, "name": 4}
CONFIDENCE = (0.6, 1.0, 0.9, 0.8, 0.6)  # by rank

# Notices that name no licence.
NOTICES = (
    Rule("all-rights-reserved", "rights reserved", "all rights reserved", RANKS["name"]),
    Rule("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain", RANKS["grant"]),
    Rule("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy", RANKS["grant"]),
    Rule("isc", "fee is hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", RANKS["grant"]),
    Rule("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted", RANKS["grant"]),
)


def license_rules() -> list[Rule]:
    """The signature rules: every licence, and every version of it, as identifier, grant, address and name."""
    rules = list(NOTICES)
    for label, keyword, name, versions, address in LICENSES:
        for version in ("", *versions.split()):
            own = f"{label}-{version}" if version else label
            number = f"(?: version| v)? v?{version}(?: [0-9]){{0,2}}" if version else ""
            code = label.replace("-", " ") + (f" {version}(?: [0-9])?(?: only| or later)?" if version else "")
            rules += [Rule(own, keyword, GRANT + name + number, RANKS["grant"]), Rule(own, keyword, name + number, RANKS["name"])]
            if address:
                rules += [Rule(own, "spdx license identifier", f"spdx license identifier {code}", RANKS["identifier"]),
                          Rule(own, " ".join(address.split()[:2]), address + (f" v?{version}(?: [0-9])?" if version else ""), RANKS["address"])]
    return rules


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, fold: Callable[[Column], Column], block: int = 64) -> Column:
    """Per element the ``fold`` of all elements before it. Blocks are folded first, so the work doesn't
    grow with the square of the length."""
    def within(part: Column, before: Column) -> Column:
        return F.transform(part, lambda _, i: fold(F.concat(F.array(before), F.slice(part, F.lit(1), i))))

    def along(cut: Column, tops: Column) -> Column:
        return F.flatten(F.transform(cut, lambda part, b: _let(fold(F.slice(tops, F.lit(1), b)), lambda before: within(part, before))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
    blocks = F.transform(starts, lambda at: F.slice(values, at, F.lit(block)))
    return _let(blocks, lambda cut: _let(F.transform(cut, fold), lambda tops: along(cut, tops)))


_FOUND = "array<struct<first_word:int,_last:int,rank:int,label:string>>"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _largest(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(-1))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rule: Column) -> Column:
    """All places of a rule, overlapping ones too: a match takes up only the space before it."""
    pattern = F.concat(F.lit(" (?=("), rule["pattern"], F.lit(") )"))
    before = F.transform(F.split(words, pattern, -1), lambda piece: _spaces(piece) + 1)

    def placed(at: Column, match: Column) -> Column:
        return F.struct((at - 1).alias("first_word"), (1 - at - _spaces(match)).alias("_last"), rule["rank"].alias("rank"), rule["label"].alias("label"))

    return _let(F.regexp_extract_all(words, pattern, F.lit(1)), lambda found: F.when(F.size(found) > 0, F.zip_with(
        F.slice(_running(before, _total), F.lit(2), F.size(found)), found, placed)).otherwise(F.array().cast(_FOUND)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], rules: Iterable[Rule] | None = None) -> DataFrame:
    """Finds licence notices in ``text``.

    ``phrases`` maps fixed phrases (lower-case words, one space apart) to labels; all their places are
    returned. ``rules`` are the signature rules (``license_rules()`` by default).

    Returns the rows and columns of ``docs`` with n_words, detections and score added or replaced.
    detections is an array of first_word and last_word (counted from 0), rank (see ``RANKS``) and label,
    in the order of their places. score is the confidence of the best detection, 0 without any. Words are runs
    of ASCII letters, digits and characters beyond ASCII. A null or empty text has none.
    """
    every = [Rule(label, phrase, phrase, 0) for phrase, label in phrases.items()]
    every += license_rules() if rules is None else list(rules)
    by_keyword: dict[str, list[Rule]] = {}
    for rule in every:
        by_keyword.setdefault(rule.keyword, []).append(rule)
    gates = F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*[F.struct(
        F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern"), F.lit(r.rank).alias("rank")) for r in own]).alias("rules"))
        for keyword, own in by_keyword.items()])

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    rows = docs.withColumn("_words", F.translate(spaced, upper, lower))
    open_rules = F.flatten(F.transform(F.filter(gates, lambda g: F.contains(F.col("_words"), g["keyword"])), lambda g: g["rules"]))
    rows = rows.withColumn("_found", F.array_sort(F.flatten(F.transform(open_rules, lambda rule: _detections(F.col("_words"), rule)))))
    # In this order every detection that covers another comes before it.
    reach = F.transform(F.sequence(F.lit(0), F.lit(len(CONFIDENCE) - 1)), lambda rank: _running(
        F.transform("_found", lambda d: F.when(d["rank"] <= rank, -d["_last"]).otherwise(-1)), _largest))
    rows = rows.withColumn("_reach", F.when(F.size("_found") > 0, reach))
    kept = F.filter("_found", lambda d, i: (d["rank"] == 0) | (F.get(F.get(F.col("_reach"), d["rank"]), i) < -d["_last"]))
    detections = F.transform(kept, lambda d: F.struct(
        d["first_word"].alias("first_word"), (-d["_last"]).alias("last_word"), d["rank"].alias("rank"), d["label"].alias("label")))
    confidence = F.array(*map(F.lit, CONFIDENCE))
    best = F.array_max(F.transform("detections", lambda d: F.get(confidence, d["rank"])))
    return (rows.withColumn("n_words", (_spaces(F.col("_words")) - 1).cast("long")).withColumn("detections", detections)
            .withColumn("score", F.coalesce(best, F.lit(0.0))).drop("_words", "_found", "_reach"))
