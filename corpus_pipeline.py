"""From raw documents to packed training sequences, in five stages.

    spark = build_session(master="local[*]")
    sequences = run(spark, "/data/corpus")

Every stage takes the session, the documents that the stage before it kept, and the data folder
(whose ``labels`` the first stage learns from). What a stage returns is written as Parquet to the
session's shared folder and read again by the next, so a lost executor repeats one stage at most.
The stages set the session's Arrow batches to 1,000 rows: with whole texts in them, Spark's usual
10,000 rows take much memory in every Python worker.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.importance import resample
from lapse.llm.line_runs import drop_shared_lines
from lapse.llm.mixing import cyclic_weights, mix_sources, word_count
from lapse.llm.near_duplicates import near_duplicates
from lapse.llm.packing import pack_documents
from lapse.llm.staging import staged
from lapse.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, sf_dir)
    return prepared


def _documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Only the columns of the documents table, with n_chars following the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


@_in_small_batches
def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that importance resampling towards well-rated texts doesn't draw."""
    return resample(docs, spark.read.parquet(table_path(sf_dir, "labels"))).where("kept").select(*docs.columns)


@_in_small_batches
def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that ten or more documents share. A document that would lose half of its
    characters or more is rather a copy of others: it stays whole, so that the next stage can keep one of
    them with all of its text. Documents without text go."""
    cleaned = drop_shared_lines(docs.withColumn("_whole", F.col("text")), min_docs=10)
    text = F.when(2 * F.length("text") > F.length("_whole"), F.col("text")).otherwise(F.col("_whole"))
    return _documents(cleaned.withColumn("text", text).where(F.col("text").rlike(r"\S")), docs.columns)


@_in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates. Rows that share an id stay together,
    as do those without one."""
    kept = near_duplicates(docs, words=5, percent=80).where("kept").select(F.col("doc_id").alias("_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that the sources have their target shares; one row per repetition."""
    sized = docs.withColumn("size", word_count("text"))
    mixed = mix_sources(sized, cyclic_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2.0)
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*docs.columns)


@_in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("shared-lines", remove_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
