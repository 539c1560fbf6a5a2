"""Document fingerprints as Merkle trees, in DataFrame expressions only.

A text's sections (parted by blank lines) hold paragraphs (lines), and these hold blocks of a few
words. Blocks end where their words say so, not after a fixed count, so an inserted or missing word
changes the block around it and leaves those behind it alike. A block's hash covers its characters, every other node's the hashes below it, so equal roots
mean equal texts, and unequal branches lead to what was edited.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A block ends behind a word with one of these last characters (every eighth or so in languages with
# Latin letters), at the latest after 16 words. Together the matches cover the whole line.
_WORD = r"(?:[^ ]++ ?+| )"
BLOCK = _WORD + r"{1,16}?(?:(?<=[dlo.!?] )|\z)|" + _WORD + "{16}"


def _node(parts: Column) -> Column:
    return F.md5(F.concat_ws(",", parts).cast("binary"))


def merkle_tree(text: str | Column) -> Column:
    """A struct of root (text), sections and paragraphs (hashes in order) and blocks (the distinct
    block hashes). A null text is an empty one, which has one empty paragraph and no block."""
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    sections = F.transform(F.split(whole, "\n\n", -1), lambda section: F.transform(
        F.split(section, "\n", -1), lambda line: F.transform(
            F.regexp_extract_all(line, F.lit(BLOCK), F.lit(0)), lambda block: F.hex(F.xxhash64(block)))))
    paragraphs = F.transform(sections, lambda section: F.transform(section, _node))
    tree = F.struct(paragraphs.alias("paragraphs"), F.array_distinct(F.flatten(F.flatten(sections))).alias("blocks"))
    tree = F.transform(F.array(tree), lambda t: F.struct(
        F.transform(t["paragraphs"], _node).alias("sections"), F.flatten(t["paragraphs"]).alias("paragraphs"), t["blocks"].alias("blocks")))
    return F.get(F.transform(tree, lambda t: F.struct(
        _node(t["sections"]).alias("root"), t["sections"].alias("sections"), t["paragraphs"].alias("paragraphs"),
        t["blocks"].alias("blocks"))), F.lit(0))


def fingerprint(tree: Column) -> Column:
    """The tree as text: its root, then the first half of every block hash."""
    return F.concat_ws(":", tree["root"], F.array_join(F.transform(tree["blocks"], lambda b: F.substring(b, 1, 8)), ""))


def likeness(tree: Column, other: Column) -> Column:
    """Between 0 and 1: the share of blocks that two trees have in common; 1 for equal texts."""
    blocks = F.size(tree["blocks"]) + F.size(other["blocks"])
    common = F.size(F.array_intersect(tree["blocks"], other["blocks"]))
    return F.when(tree["root"] == other["root"], 1.0).when(blocks == 0, 0.0).otherwise(2 * common / F.greatest(blocks, F.lit(1)))


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """The places (from 0) of the paragraphs of ``tree`` that ``other`` doesn't hold; empty when
    the roots are equal."""
    places = F.transform(tree["paragraphs"], lambda p, i: F.when(~F.array_contains(other["paragraphs"], p), i))
    return F.when(tree["root"] == other["root"], F.array().cast("array<int>")).otherwise(F.array_compact(places))


def first_edit(tree: Column, other: Column) -> Column:
    """The place (from 0) of the first paragraph that differs between two trees, also where only one of
    them has it; null when none does."""
    same = F.zip_with(tree["paragraphs"], other["paragraphs"], lambda a, b: a.eqNullSafe(b))
    return F.nullif(F.array_position(same, False), F.lit(0).cast("long")) - 1
