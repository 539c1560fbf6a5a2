"""Writers: submission files, bounded-size extracts and user-disjoint table layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType([T.StructField("msno", T.StringType()),
                                  T.StructField("is_churn", T.DoubleType())])


# Headed CSV that keeps texts as they are: outer spaces, quotes, line breaks and empty texts.
EXACT_CSV = {"header": True, "escape": '"', "emptyValue": '""', "nullValue": "\\N",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType, key: str = "msno") -> DataFrame:
    """Reads files written with ``EXACT_CSV``. ``key`` is never null, so there the mark for a
    missing value is that very text."""
    options = EXACT_CSV | {"emptyValue": "", "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path).withColumn(key, F.coalesce(key, F.lit("\\N")))


def write_predictions(spark: SparkSession, scores: DataFrame, path: str, score_col: str = "is_churn") -> DataFrame:
    """Writes exactly ``msno, is_churn`` as headed CSV (overwriting) and returns it read back.

    Every part file carries the header, so the folder reads back as one table.
    """
    out = scores.select("msno", F.col(score_col).cast("double").alias("is_churn"))
    out.write.mode("overwrite").options(**EXACT_CSV).csv(path)
    return read_exact_csv(spark, path, PREDICTION_SCHEMA)


def extract_subset(df: DataFrame, ids: DataFrame, path: str, max_rows: int, key: str = "msno") -> DataFrame:
    """Keeps the rows whose key is in ``ids`` and writes them in files of at most
    ``max_rows`` rows each; returns the kept rows (not yet read back).

    Tasks hold their share of the ids and pass the rows by, so memory doesn't grow with the rows,
    not even with those of one very busy user."""
    kept = df.join(ids.select(key).distinct().hint("shuffle_hash"), key, "left_semi")
    kept.write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(path)
    return kept


def part_of(key: str = "msno", parts: int = 10):
    """A user's part, from a hash of the key alone (not of row order or cluster size)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")


def partition_by_entity(df: DataFrame, path: str, parts: int = 10, key: str = "msno") -> None:
    """Stores ``df`` in ``parts`` user-disjoint parts, one folder per part."""
    df.withColumn("part", part_of(key, parts)).write.mode("overwrite").partitionBy("part").parquet(path)
