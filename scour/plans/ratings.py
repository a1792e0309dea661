"""The ratings fact table: typing, stored order, per-film counts and anomaly checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.functions.numbers import epoch_seconds_to_timestamp
from scour.operators.combine import group_count
from scour.plans import inputs
from scour.sources.tables import RATINGS_SCHEMA, file_row_offsets, index_range_reader, stored_index

# Rows per chunk when a per-user running maximum is split into bounded pieces.
SCAN_CHUNK_ROWS = 1 << 20


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with the Unix-seconds timestamp as a zone-less UTC TIMESTAMP_NTZ."""
    cols = [c for c in ratings.columns if c != "timestamp"]
    return ratings.select(*cols, epoch_seconds_to_timestamp(F.col("timestamp")).alias("timestamp"))


def indexed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings fresh from their Parquet scan with ``index``, the 0-based stored-order place."""
    return stored_index(ratings)


def rating_counts(ratings: DataFrame) -> DataFrame:
    """(movieId, rating, count): non-null userIds per film and rating value, NULL keys left out."""
    return group_count(ratings, ["movieId", "rating"], "userId")


def with_earlier_max(indexed: DataFrame, key: str = "userId", order: str = "index",
                     value: str = "timestamp", chunk_rows: int = SCAN_CHUNK_ROWS) -> DataFrame:
    """Add ``earlier_max``: the greatest ``value`` among earlier rows (by ``order``) of the same ``key``.

    A running maximum split in two levels so no task holds a whole key: rows
    are cut into chunks of ``chunk_rows`` consecutive ``order`` values; a
    window inside each (key, chunk) gives the in-chunk running maximum, and a
    window over the per-(key, chunk) maxima (one row per chunk a key touches)
    carries the maximum of earlier chunks in.
    """
    chunked = indexed.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)))
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_cmax"))
    carry = per_chunk.select(
        key, "_chunk",
        F.max("_cmax").over(Window.partitionBy(key).orderBy("_chunk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    inner = F.max(value).over(Window.partitionBy(key, "_chunk").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    out = chunked.withColumn("_inner", inner).join(carry, [key, "_chunk"], "left")
    return out.withColumn("earlier_max", F.greatest("_inner", "_carry")).drop("_chunk", "_inner", "_carry")


def late_rows(indexed: DataFrame) -> DataFrame:
    """Rows stored after a row of the same user with a later timestamp, and their lag."""
    scanned = with_earlier_max(indexed)
    return scanned.filter(F.col("earlier_max") > F.col("timestamp")).select(
        "index", "userId", "movieId", "rating", "timestamp",
        (F.col("earlier_max") - F.col("timestamp")).alias("lag_seconds"))


def repeated_rows(ratings: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once (NULLs equal), with their number of copies."""
    cols = ["userId", "movieId", "rating", "timestamp"]
    return ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def merged_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per user and film of either table: the newest rating, and what ``new`` changed.

    On equal timestamps the higher rating wins, whichever table it is in, so rows in any order,
    repeated rows and a second merge of the same delivery give the same ratings. Rows with a
    null are left out. ``change`` is 'added', 'changed' or 'kept'. Each task reduces its rows
    to one per user and film before they are shuffled.
    """
    columns = ["userId", "movieId", "rating", "timestamp"]
    both = old.select(*columns, F.lit(True).alias("_old")).unionByName(new.select(*columns, F.lit(False).alias("_old"))).dropna()
    row = F.struct("timestamp", "rating")
    newest = both.groupBy("userId", "movieId").agg(F.max(row).alias("_now"), F.max(F.when(F.col("_old"), row)).alias("_before"))
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_before") != F.col("_now"), "changed").otherwise("kept")
    return newest.select("userId", "movieId", "_now.rating", "_now.timestamp", change.alias("change"))


# Jobs taking (spark, folder).

def rating_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per film and observed rating value."""
    return rating_counts(inputs.user_ratings(spark, folder))


def load_ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, indexed ratings table (what the load step stores)."""
    return typed_ratings(indexed_ratings(inputs.user_ratings(spark, folder))).select(
        "index", "userId", "movieId", "rating", "timestamp")


def first_indexed(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """The first ``n`` ratings in stored order with ``index``, reading only the files holding them."""
    offsets = file_row_offsets(inputs.user_ratings(spark, folder))
    return index_range_reader(spark, offsets, RATINGS_SCHEMA)(0, n)


def first_ratings(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` ratings in stored order, unchanged, with their ordinal."""
    idx = first_indexed(spark, folder, n)
    return idx.select(F.col("index").alias("ordinal"), "userId", "movieId", "rating", "timestamp")


def late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled ratings and by how many seconds they lag the user's latest earlier rating."""
    return late_rows(indexed_ratings(inputs.user_ratings(spark, folder)))


def repeated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows stored more than once with identical values."""
    return repeated_rows(inputs.user_ratings(spark, folder))
