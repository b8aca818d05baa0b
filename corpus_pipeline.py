"""From raw documents to token ids: the stages of a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm import stages
from turnstile.llm.staging import stored

STAGES = [
    ("language", stages.keep_known_languages),
    ("quality", stages.keep_good_quality),
    ("near-duplicates", stages.keep_one_per_group),
    ("benchmark", stages.drop_contaminated),
    ("token-ids", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each one's result is stored and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
