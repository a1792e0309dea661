"""Each corpus operator applied to its whole table: functions of a Spark session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scour.llm import byte_bpe, decontamination, passages, personal_data, quality_classifier, quality_rules, simhash, token_alignment, token_counts, warc
from scour.llm.staging import table
from scour.session import fresh_work_path


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, word for word or nearly so."""
    return decontamination.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it stays within the fences of its language and source."""
    return quality_rules.judge(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, by 3-word shingles and at most 3 differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data."""
    return personal_data.entity_digests(table(spark, folder, "documents"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    model = quality_classifier.fit(docs, labels.where(~quality_classifier.held_out()))
    return quality_classifier.classify(docs, model).select("doc_id", quality_classifier.held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def tokenizer_file(spark: SparkSession, name: str, tokenizers: str | None = None) -> bytes:
    """The content of a file in the folder ``tokenizers`` (by default TOKENIZER_DIR)."""
    return byte_bpe.read_ranks(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def read_ranks(spark: SparkSession, tokenizers: str | None = None) -> bytes:
    """The rank file for many languages in the folder ``tokenizers`` (by default TOKENIZER_DIR)."""
    return tokenizer_file(spark, "byte_bpe_multi_50k.tiktoken", tokenizers)


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizers`` is the folder of rank files (by default TOKENIZER_DIR)."""
    return byte_bpe.tokenized(table(spark, folder, "documents").select("doc_id", "text"), read_ranks(spark, tokenizers)).drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, pages with a payload already held as revisits, and list what reading them gives."""
    path = fresh_work_path(spark, "archives")
    warc.write_archives(warc.with_first_page(table(spark, folder, "pages")), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_budgets(spark: SparkSession, folder: str, limit: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    return token_counts.token_budgets(table(spark, folder, "documents"), tokenizer_file(spark, "byte_bpe_50k.json", tokenizers), limit)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    a, b = (tokenizer_file(spark, name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align(table(spark, folder, "documents"), a, b)
