"""The operators applied to the tables of a data folder, with production settings.

Every job takes a session and the folder and reads its whole tables (``documents``, ``labels``,
``pages``, ``benchmark``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.alignment import align_tokenizers
from lapse.llm.importance import resample
from lapse.llm.languages import identify_languages
from lapse.llm.licenses import scan_licenses
from lapse.llm.line_runs import drop_shared_lines
from lapse.llm.mixing import cyclic_weights, mix_sources, word_count
from lapse.llm.near_duplicates import near_duplicates
from lapse.llm.packing import pack_documents
from lapse.llm.quality_rules import References, apply_quality_rules
from lapse.llm.staging import staged
from lapse.llm.target_sampling import draw_like
from lapse.llm.toxicity import score_toxicity
from lapse.llm.url_filter import judge_urls
from lapse.sources.tables import table_path

# Sites whose verdict is set by hand.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))

# Phrases whose every place is reported, next to what the signature rules find.
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents that share at least 80% of their four-word shingles; per document its set
    size, the smallest id of its group and whether it is that document."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all documents to one and a half times their words, no source more than twice.
    Sources weigh 3, 1, 2 and so on in the order of their names, a missing name last."""
    docs = _table(spark, data_dir, "documents")
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    mixed = mix_sources(sized, cyclic_weights(sized, (3, 1, 2)), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def important_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document under the labelled good texts, and whether it is drawn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs, _table(spark, data_dir, "labels")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of up to 2,048 tokens; each piece with a checksum of
    its ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops lines found in ten or more documents; per document how many, and a digest of the rest."""
    cleaned = drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for every document: counts, distances to the nearest language, and verdict."""
    docs = _table(spark, data_dir, "documents")
    return apply_quality_rules(docs.select("doc_id", "text"), References(docs)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of all documents of 20 words or more, those that resemble the benchmark texts first."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return draw_like(docs, _table(spark, data_dir, "benchmark"), percent=10, longest=1, buckets=10_000, least_words=20, seed=2024)


def _joined_labels(detections: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: places of the fixed phrases, and the labels of all detections."""
    found = scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"), LICENSE_PHRASES)
    found = found.withColumn("base", F.filter("detections", lambda d: d["rank"] == 0))
    starts = F.transform("base", lambda d: d["first_word"].cast("long"))
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), _joined_labels(F.col("base")).alias("base_labels"),
                        _joined_labels(F.col("detections")).alias("labels"), "score")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, with a digest of the aligned groups."""
    aligned = align_tokenizers(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
