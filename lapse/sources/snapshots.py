"""Get-or-build store for feature snapshots.

A snapshot is one feature family computed for one spine at one cutoff with one set of
parameters. It is stored as Parquet under ``<root>/<family>/cutoff=<date>/params=<key>``, so
the folder tree reads back as a table partitioned by cutoff and parameter key, and rebuilding
one key overwrites that folder alone. A folder counts as stored only once Spark has written
its ``_SUCCESS`` marker, so a build stopped half way is rebuilt by the next call.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapse.functions.dates import as_date
from lapse.sources.files import is_complete


class MissingSnapshot(LookupError):
    """The key is not stored and no input was given to build it."""


def params_key(params: dict) -> str:
    """A short stable key for the family parameters (order of keys does not matter)."""
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, family: str, cutoff, params: dict) -> str:
        return f"{self.root}/{family}/cutoff={as_date(cutoff).isoformat()}/params={params_key(params)}"

    def has(self, family: str, cutoff, params: dict) -> bool:
        return is_complete(self.spark, self.folder(family, cutoff, params))

    def read(self, family: str, cutoff, params: dict) -> DataFrame:
        if not self.has(family, cutoff, params):
            raise MissingSnapshot(f"no stored snapshot for {family} at {as_date(cutoff)} with {params}")
        return self.spark.read.parquet(self.folder(family, cutoff, params))

    def write(self, df: DataFrame, family: str, cutoff, params: dict) -> DataFrame:
        """Store ``df`` under the key, replacing that key only, and return the stored rows."""
        df.write.mode("overwrite").parquet(self.folder(family, cutoff, params))
        return self.read(family, cutoff, params)

    def get_or_build(self, family: str, cutoff, params: dict,
                     build: Callable[[], DataFrame] | None) -> tuple[DataFrame, bool]:
        """The stored rows for the key, building and storing them first when absent.

        Returns the rows and whether they were built by this call. Without ``build`` a
        missing key raises ``MissingSnapshot``.
        """
        if self.has(family, cutoff, params):
            return self.read(family, cutoff, params), False
        if build is None:
            raise MissingSnapshot(f"no stored snapshot for {family} at {as_date(cutoff)} with {params}")
        return self.write(build(), family, cutoff, params), True
