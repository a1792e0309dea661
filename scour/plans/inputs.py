"""Where the job's three inputs live inside an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scour.sources.records import read_record_table
from scour.sources.tables import read_film_metadata, read_user_ratings

WIKI = "wiki_records"
METADATA = "film_metadata"
RATINGS = "user_ratings"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def wiki_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped encyclopedia records: (source_file, position, record JSON text)."""
    return read_record_table(spark, table_path(folder, WIKI))


def film_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The metadata export, every field as text."""
    return read_film_metadata(spark, table_path(folder, METADATA))


def user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings fact table."""
    return read_user_ratings(spark, table_path(folder, RATINGS))
