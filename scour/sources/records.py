"""Irregular JSON records.

A record collection is a DataFrame ``(source_file, position, record)`` where
``record`` is the JSON object text. ``(source_file, position)`` identifies a
record and, sorted, gives file order. Parsing turns the text into
``MAP<STRING, VARIANT>``: every key exactly as written, a present JSON null
kept apart from an absent key, and values free to change kind between records.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.sources.file_texts import json_array_records
from scour.sources.splits import pieces_of_files, with_state

RECORD_SCHEMA = "source_file STRING, position BIGINT, record STRING"
PARSED_TYPE = "map<string,variant>"


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored record table (Parquet) with its declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def name_below(root: str, path: Column) -> Column:
    """A listed file's name as its path below ``root``, or below its part without wildcards, which tells files of different folders apart."""
    plain = re.split(r"/[^/]*[*?\[{]", root.rstrip("/").split("://")[-1].removeprefix("file:"))[0] + "/"
    at = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(F.locate(plain, at) > 0, F.substring_index(at, plain, -1)).otherwise(F.substring_index(at, "/", -1))


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of objects, as a record table.

    One row per array element, with the file's name and the element's 0-based position.
    A large file is read by many tasks.
    """
    found = json_array_records(pieces_of_files(spark, path, "}"))
    return found.select(name_below(path, F.col("_file")).alias("source_file"), "position", "record")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files (one object per line) as a record table, positions recovered.

    Lines are numbered from 0 within their file, however it is split over tasks. Blank
    lines are skipped and do not count. Where the files lie in folders ``source_file=<name>``,
    that is their name, else their path below ``path``.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    name = F.col("source_file").cast("string") if "source_file" in lines.columns else name_below(path, F.col("_metadata.file_path"))
    pieces = lines.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_seq"), name.alias("source_file"), F.col("value").alias("record"))
    return with_state(pieces, F.lit(0), F.lit(1), F.lit(0)).select("source_file", F.col("_before").cast("bigint").alias("position"), "record")


def parse_record(text: Column) -> Column:
    """JSON object text to ``MAP<STRING, VARIANT>``; text that is not an object fails the job.

    When a key occurs twice in one object the last value counts.
    """
    blank = F.when(text.isNotNull(), F.raise_error(F.lit("a record text is empty")))
    return F.coalesce(F.from_json(text, PARSED_TYPE, {"mode": "FAILFAST"}), blank)


def parse_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Replace the JSON text column by its parsed map."""
    return df.withColumn(column, parse_record(F.col(column)))


def record_as_json_text(record: Column) -> Column:
    """A parsed record as ``MAP<STRING, STRING>`` of compact JSON value texts."""
    return F.transform_values(record, lambda k, v: F.to_json(v))
