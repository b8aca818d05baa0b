"""The operators as stages of a corpus pipeline: documents in, documents out.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the columns of
``docs`` for the documents they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.contamination import BROADCAST_VALUES, find_contamination
from turnstile.llm.language import recognised, train_language_model
from turnstile.llm.quality import chance_of_good, read_grades, train_quality_model
from turnstile.llm.sentencepieces import default_model, encode_pieces
from turnstile.llm.simhash import simhash_groups
from turnstile.llm.staging import small_side, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told.

    These are null texts, texts without letters, and texts unlike the labelled
    documents of every language. Without labels, all texts with letters stay.
    """
    return recognised(docs, train_language_model(docs))


#: Least probability of the best grade with which a document is kept. Low, as a clean document lost costs more.
KEEP_GOOD = 0.2


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic and poor documents: those that are hardly ever rated good."""
    model = train_quality_model(docs, read_grades(spark, data_dir))
    return docs.where(chance_of_good(docs, model) >= KEEP_GOOD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat an id stay or go together, and documents without an id stay.
    """
    groups = simhash_groups(docs)
    return docs.join(stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; those without an id stay."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(small_side(found.select("doc_id").distinct(), BROADCAST_VALUES), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to; the last stage."""
    return encode_pieces(docs, default_model(), ["doc_id", "lang", "source"], decoded=True)
