"""URL filtering by host and path rules, and by a weighted vocabulary of suspicious terms."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One of these terms in a URL is enough to reject it.
STRICT = (
    "camgirl", "camgirls", "casino", "casinos", "cialis", "escorts", "hentai", "milf", "nsfw", "nudes", "onlinecasino", "poker", "porn",
    "porno", "sexcam", "sportsbook", "tramadol", "viagra", "warez", "xanax", "xxx",
)
# People also write about these, so they reject a site that is named after them, and count as soft elsewhere.
TOPICS = ("escort", "fetish", "jackpot", "malware", "phishing", "roulette", "slots", "spam")
# These are harmless alone; several different ones in one URL are not.
SOFT = (
    "ads", "adserver", "adult", "affiliate", "bets", "betting", "cheap", "clickbait", "dating", "free", "gambling", "keygen",
    "lottery", "meds", "nude", "pills", "popunder", "popup", "replica", "rx", "sex", "sexy", "torrent", "torrents", "track", "tracker", "tracking", "x",
)
# Names of sites join words without a sign, so there a long strict term may also begin or end a longer word.
JOINED = 6

_HOST = re.compile(r"(?:[^/?#]*://)?([^/?#]*)")


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...], topics: tuple[str, ...]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for kind, words in (("soft", soft), ("topic", topics), ("strict", strict)):
        for term in words:
            terms.add_word(term, (term, kind))
    terms.make_automaton()
    return terms


def term_hits(url: str, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, topics: tuple[str, ...] = TOPICS) -> tuple[int, int]:
    """How many different strict and soft terms a URL holds as whole words: no letter or digit may
    stand directly before or after a term. Percent-encoded characters count as what they stand for.

    In the host name, topics are strict terms, and strict terms of six letters or more need a boundary on
    one side only. Elsewhere topics are soft. Soft terms of one letter don't count in the query string
    and fragment, where ``ref=x`` is common.
    """
    host_end = _HOST.match(url).end()
    host = unquote(url[:host_end]).lower()
    parameters = re.compile("[?#]|$").search(url, host_end).start()
    address = host + unquote(url[host_end:parameters]).lower()
    url = address + unquote(url[parameters:]).lower()
    found: dict[str, bool] = {}
    for end, (term, kind) in _automaton(strict, soft, topics).iter(url):
        start, in_host = end - len(term) + 1, end < len(host)
        joined = (start > 0 and url[start - 1].isalnum()) + url[end + 1:end + 2].isalnum()
        if joined > (in_host and kind == "strict" and len(term) >= JOINED) or (len(term) == 1 and end >= len(address)):
            continue
        found[term] = found.get(term, False) or kind == "strict" or (kind == "topic" and in_host)
    n_strict = sum(found.values())
    return n_strict, len(found) - n_strict


def _fits(host: Column, path: Column, prefix: str) -> Column:
    name, _, below = prefix.partition("/")
    return ((host == name) | host.endswith("." + name)) & path.startswith("/" + below)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = (), url: str = "url", soft_hits: int = 2,
               strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Allows or blocks every URL.

    ``rules`` is a short list of (allow or block, prefix) with prefixes like ``example.com/en/``.
    A rule fits its host and all subdomains if the URL's path starts with its own; the longest
    that fits decides. Without one, a URL is blocked for one strict term or ``soft_hits``
    different soft terms anywhere in it, query string and fragment included.

    Returns the rows and columns of ``pages`` with host, path, rule (null if none fits),
    strict_terms, soft_terms (0 where a rule decides) and verdict added or replaced. A null URL,
    or one without ``://``, has an empty host and path, so no rule fits; a null one is allowed.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = pages.select(F.struct("*").alias("_page"), F.translate(F.regexp_extract(address, pattern, 1), upper, lower).alias("host"),
                        F.regexp_extract(address, pattern, 2).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for action, prefix in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        fits = _fits(F.col("host"), F.col("path"), prefix)
        rule, verdict = F.when(fits, F.lit(prefix)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    rows = rows.withColumns({"rule": rule, "_ruled": verdict})

    kind = T.StructType([T.StructField("strict", T.LongType()), T.StructField("soft", T.LongType())])

    @F.pandas_udf(kind)
    def count(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([term_hits(u, strict, soft, topics) if u else (0, 0) for u in urls], columns=["strict", "soft"])

    rows = rows.withColumn("_hits", count(F.when(F.col("rule").isNull(), F.col("_page").getField(url))))
    suspicious = (F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_hits)
    added = ["host", "path", "rule", "strict_terms", "soft_terms", "verdict"]
    return rows.select(*[F.col("_page").getField(c).alias(c) for c in pages.columns if c not in added], "host", "path", "rule",
                       F.col("_hits.strict").alias("strict_terms"), F.col("_hits.soft").alias("soft_terms"),
                       F.coalesce("_ruled", F.when(suspicious, "block").otherwise("allow")).alias("verdict"))
