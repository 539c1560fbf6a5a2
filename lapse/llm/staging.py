"""Written intermediate tables, and the word pattern that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapse.session import run_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the session's shared folder and reads it back.

    The copy cuts the lineage, so a lost executor costs a re-read instead of a recomputation,
    and every later use sees the same rows.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
