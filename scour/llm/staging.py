"""Reading corpus tables and cutting lineage with tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scour.session import fresh_work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before, and each further use
    of the table reads only the columns that it needs.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
