"""Tabular inputs: the metadata export and the ratings fact table.

Both are read with declared schemas and matched by name. ``stored_index``
gives each row its 0-based place in stored order (files in path order, rows
in file order) without a global sort or a single-partition window over rows.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.session import fresh_work_path
from scour.sources.file_texts import CSV_NULL_TOKENS, csv_rows
from scour.sources.splits import pieces_of_files

METADATA_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)
METADATA_SCHEMA = ", ".join(f"{c} STRING" for c in METADATA_COLUMNS)
RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"
RATINGS_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def read_film_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata export (Parquet, every field as text)."""
    return spark.read.schema(METADATA_SCHEMA).parquet(path)


def read_user_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings fact table (Parquet)."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(path)


def read_metadata_csv(spark: SparkSession, path: str, null_tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Read headed metadata CSV files whose quoted fields may span lines, all columns as text.

    Large files are read by many tasks. Columns are matched by each file's own header, not by
    position; text in ``null_tokens`` reads as NULL.
    """
    return csv_rows(pieces_of_files(spark, path, "\n"), METADATA_COLUMNS, null_tokens).select(*METADATA_COLUMNS)


def line_order() -> list[Column]:
    """Columns giving a text scan's stored order: file, split start, then place in the split.

    A text file may be split across tasks; splits of one file start at
    increasing offsets and each task reads its split in order, so
    (file, split start, monotonically increasing id) sorts rows as stored.
    Must be taken in the projection right after the scan.
    """
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq")]


def read_ratings_csv(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Read a headed ratings CSV and cast its columns by name.

    ``with_order`` adds the stored-order columns of :func:`line_order`.
    """
    df = spark.read.option("header", True).csv(path)
    return df.select(
        F.col("userId").try_cast("bigint").alias("userId"),
        F.col("movieId").try_cast("bigint").alias("movieId"),
        F.col("rating").try_cast("double").alias("rating"),
        F.col("timestamp").try_cast("bigint").alias("timestamp"),
        *(line_order() if with_order else []),
    )


def first_rows(df: DataFrame, n: int, name: str = "ordinal") -> DataFrame:
    """The first ``n`` rows of a scan carrying :func:`line_order` columns, with their ordinal.

    A top-k: each task keeps at most ``n`` rows before they are merged.
    """
    order = [F.col("_file"), F.col("_block"), F.col("_seq")]
    top = df.orderBy(*order).limit(n)
    cols = [c for c in df.columns if c not in ("_file", "_block", "_seq")]
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias(name), *cols)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the row's file path and its position in that file.

    Works on a DataFrame fresh from a Parquet scan, before any other step.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def stored_index(df: DataFrame, name: str = "index") -> DataFrame:
    """Add the 0-based place of each row in stored order as column ``name``, to a fresh Parquet scan."""
    return index_in_files(with_stored_order(df), name)


def index_in_files(rows: DataFrame, name: str = "index") -> DataFrame:
    """Replace ``_file`` and ``_row`` by ``name``, the row's 0-based place with files in name order.

    Per-file row counts (one small row per file) are turned into file offsets
    by a window over files, and joined back. That table is written first, so that
    its size is known when the join is planned: a small one is broadcast, and the
    rows are not shuffled by file.
    """
    path = fresh_work_path(rows.sparkSession, "file_offsets")
    offsets_of_files(rows).coalesce(1).write.parquet(path)
    offsets = rows.sparkSession.read.schema("_file STRING, _n BIGINT, _offset BIGINT").parquet(path).drop("_n")
    cols = [c for c in rows.columns if c not in ("_file", "_row")]
    return rows.join(offsets, "_file").select((F.col("_offset") + F.col("_row")).alias(name), *cols)


def file_row_offsets(df: DataFrame) -> DataFrame:
    """Per file of a fresh Parquet scan: ``_file``, its row count ``_n`` and ``_offset``,
    the number of rows in files before it in path order (one small row per file)."""
    return offsets_of_files(with_stored_order(df))


def offsets_of_files(rows: DataFrame) -> DataFrame:
    """:func:`file_row_offsets` of rows that carry ``_file``."""
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.select(
        "_file", "_n",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))


def readable_path(listed: str) -> str:
    """A listed file path in the form that readers take: decoded, with glob characters escaped."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(listed))


def index_range_reader(spark: SparkSession, offsets: DataFrame, schema: str, name: str = "index"):
    """A function ``(start, stop) -> DataFrame`` of rows with ``start <= index < stop``.

    ``offsets`` is :func:`file_row_offsets` of the table; each call reads only
    the files overlapping the range, found by a filter on that small table.
    """
    def rows(start: int, stop: int) -> DataFrame:
        files = offsets.filter((F.col("_offset") < stop) & (F.col("_offset") + F.col("_n") > start))
        paths = [readable_path(r._file) for r in files.select("_file").collect()]
        if not paths:
            return spark.createDataFrame([], f"{name} BIGINT, {schema}")
        df = with_stored_order(spark.read.schema(schema).parquet(*paths))
        cols = [c.strip().split(" ")[0] for c in schema.split(",")]
        out = df.join(F.broadcast(files.select("_file", "_offset")), "_file").select(
            (F.col("_offset") + F.col("_row")).alias(name), *cols)
        return out.filter((F.col(name) >= start) & (F.col(name) < stop))
    return rows
