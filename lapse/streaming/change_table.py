"""A stored table of current rows per key, kept up to date by small batches of changes.

Every batch of changed rows becomes a run of its own, so writing costs as much as the batch holds,
however large the table is. When a level holds ``FANOUT`` runs they are merged into one of the next
level, so n batches leave about log(n) runs to read and a row is rewritten log(n) times. Readers take
each key's row from the latest run that has it, or add up what the runs have for it.

Runs are never changed. A folder ``<level>-<first batch>-<last batch>-<id>`` counts once it is complete
and no other run covers its batches, so a writer that was stopped halfway leaves nothing to repair.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.sources.files import is_complete, list_folders, remove_own_folder

FANOUT = 8


class Run(NamedTuple):
    level: int
    first: int
    last: int
    path: str


class ChangeTable:
    """The table in ``folder``: rows of ``schema`` with one current row per ``keys``.

    With ``sums``, an aggregate per other column, changes are added to a key's row instead of replacing it.
    Runs are sorted by ``order``, so that a filter on these columns reads little of them."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | T.StructType, keys: list[str], fanout: int = FANOUT,
                 sums: dict[str, Column] | None = None, order: tuple[str, ...] = ()):
        self.spark, self.folder, self.keys, self.fanout = spark, folder.rstrip("/"), keys, fanout
        self.sums, self.order = sums, order
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.replaced: list[str] = []  # runs of this writer that its last merge made superfluous
        self.written: set[str] = set()

    def runs(self) -> list[Run]:
        """The complete runs that no other covers, in batch order."""
        found = []
        for path in list_folders(self.spark, self.folder):
            level, first, last, _ = path.rsplit("/", 1)[1].split("-")
            if is_complete(self.spark, path):
                found.append(Run(int(level), int(first), int(last), path))
        live: list[Run] = []
        for run in sorted(found, key=lambda r: (r.first, -r.last, -r.level, r.path)):
            if not live or run.last > live[-1].last:
                live.append(run)
        return live

    def _stored(self, runs: list[Run]) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("_batch", T.LongType())])
        if not runs:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(*[r.path for r in runs])

    def _rows(self, runs: list[Run]) -> DataFrame:
        rows = self._stored(runs)
        if len(runs) < 2:  # a run has one row per key
            return rows
        stored = rows.schema
        if self.sums is not None:
            added = rows.groupBy(*self.keys).agg(*[total.alias(c) for c, total in self.sums.items()], F.max("_batch").alias("_batch"))
            return added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored])
        others = [F.col(c) for c in self.schema.names if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others, "_batch"), "_batch").alias("_row"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_row.{c}").alias(c) for c in stored.names])

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> None:
        path = f"{self.folder}/{level}-{first}-{last}-{uuid.uuid4().hex}"
        (rows.sortWithinPartitions(*self.order) if self.order else rows).write.parquet(path)
        self.written.add(path)

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Takes in the new rows of the changed keys (one per key: whole rows, or what to add). Batches are numbered
        upwards; one that is already in the table is skipped, so it may be delivered again."""
        runs = self.runs()
        if runs and runs[-1].last >= batch:
            return
        self._write(changes.select(*self.schema.names, F.lit(batch).cast("long").alias("_batch")), 0, batch, batch)
        self._merge()

    def _merge(self) -> None:
        while True:
            runs = self.runs()
            level = runs[-1].level
            newest = runs[-self.fanout:]
            if len(newest) < self.fanout or any(r.level != level for r in newest):
                return
            self._write(self._rows(newest), level + 1, newest[0].first, newest[-1].last)
            # Someone may still read the runs just merged; those of the merge before are free.
            for path in self.replaced:
                remove_own_folder(self.spark, path)
            self.replaced = [r.path for r in newest if r.path in self.written]
            self.written.difference_update(self.replaced)

    def brought(self, batch: int) -> DataFrame:
        """The rows that a batch brought and no later one changed."""
        runs = [r for r in self.runs() if r.first <= batch <= r.last]
        return self._stored(runs).where(F.col("_batch") == batch).select(*self.schema.names)

    def read(self) -> DataFrame:
        """The current rows; none before the first batch."""
        return self._rows(self.runs()).select(*self.schema.names)
