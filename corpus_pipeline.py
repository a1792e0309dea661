"""From raw documents to training tokens: five stages, each of which works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scour.llm import byte_bpe, decontamination, personal_data, quality_classifier, simhash
from scour.llm.queries import read_ranks
from scour.llm.staging import stage, table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, folder, "labels").where(~quality_classifier.held_out())
    return quality_classifier.classify(docs, quality_classifier.fit(docs, labels)).where("predicted = 1").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    leaks = decontamination.find(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redacted(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into tokens, and describe what decoding them gives."""
    return byte_bpe.tokenized(docs, read_ranks(spark))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared work folder and read again."""
    docs = table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "_"))
    return docs
