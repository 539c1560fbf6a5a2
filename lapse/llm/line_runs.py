"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

A store keeps, per line key, in how many documents it was seen. Every batch of documents adds one
run, sorted by key; when a level holds ``FANOUT`` runs they are merged into one run of the next
level, so n batches leave about log(n) runs to read and each key is rewritten log(n) times.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.llm.staging import staged
from lapse.session import run_folder

FANOUT = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: str) -> Column:
    """The distinct keys of a text's lines: outer ASCII white space stripped, A-Z lower-cased.
    Blank lines have no key."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    keys = F.transform(lines, lambda x: F.translate(F.btrim(x, F.lit(_SPACE)), _UPPER, _LOWER))
    return F.array_remove(F.array_distinct(keys), "")


class LineRuns:
    """Levelled runs of (key, n_docs) in a folder of their own."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = run_folder(spark, "llm/line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, level: int, run: DataFrame) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written}"
        self.written += 1
        run.repartitionByRange("key").sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = self._read(self.levels[level]), []
            self._write(level + 1, merged)

    def _read(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("key binary, n_docs long").parquet(*paths)
        return runs.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def frequent(self, min_docs: int) -> DataFrame:
        """The keys seen in at least ``min_docs`` documents so far."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], "key binary")
        return self._read(paths).where(F.col("n_docs") >= min_docs).select("key")

    def add(self, keys: DataFrame, min_docs: int) -> None:
        """Adds a batch (one row per document and key). Keys already known as frequent are
        anti-joined away first: their count decides nothing any more."""
        counts = keys.groupBy("key").agg(F.count("*").alias("n_docs"))
        if self.levels:
            counts = counts.join(self.frequent(min_docs), "key", "left_anti")
        self._write(0, counts)


_REWRITTEN = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])


@F.pandas_udf(_REWRITTEN)
def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, dropped):
        lines = (text or "").split("\n")
        if keys is None or not len(keys):
            rows.append((text or "", len(lines), 0))
            continue
        gone = set(map(bytes, keys))
        kept = [x for x in lines
                if hashlib.md5(x.strip(_SPACE).encode().lower()).digest() not in gone]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Removes every line whose key occurs in at least ``min_docs`` documents, in all of them.

    Returns the rows and columns of ``docs`` with ``text`` rewritten and n_lines (before) and
    n_dropped added or replaced. The other lines stay as they are, joined by newlines. A null or
    empty text is one empty line and becomes empty text. Blank lines are never dropped. Every row
    counts as a document, also a repeated one or one without an id.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    found = staged(docs.select(F.col("doc_id").alias("_id"), batch, F.explode(line_keys("text")).alias("line"))
                   .select("_id", "batch", F.unhex(F.md5(F.col("line").cast("binary"))).alias("key")), "lines")
    runs = LineRuns(docs.sparkSession)
    for i in range(batches):
        runs.add(found.where(F.col("batch") == i).select("key"), min_docs)
    dropped = (found.join(staged(runs.frequent(min_docs), "frequent-lines"), "key")
               .groupBy("_id").agg(F.collect_set("key").alias("_keys")))
    rows = docs.drop("n_lines", "n_dropped").join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    rows = rows.withColumn("_new", _without("text", "_keys"))
    columns = [F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    return rows.select(*columns, "_new.n_lines", "_new.n_dropped")
