"""Structured Streaming jobs over tables that grow by new files.

Each job reads its source as a file stream, keeps its progress in a
checkpoint below the session's checkpoint root, and stores its output so that
a stop and restart neither loses nor repeats a row: micro-batches are written
idempotently (a retried batch replaces its own output) and the checkpoint
records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.plans import inputs
from scour.plans import ratings as RT
from scour.plans import wiki as W
from scour.sources.records import RECORD_SCHEMA
from scour.sources.tables import RATINGS_SCHEMA
from scour.streaming.files import BatchStore, job_root, latest_per_key, run_available, stream_path

COUNTS_SCHEMA = "movieId BIGINT, rating DOUBLE, count BIGINT"
KEPT_SCHEMA = "imdb_id STRING, source_file STRING, position BIGINT, record STRING"


def _ratings_stream(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(source))


def running_rating_counts(spark: SparkSession, source: str, root: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-film, per-value counts current from a ratings file stream.

    A streaming aggregation holds the running counts in its state store; each
    micro-batch emits the counts it changed, and each key's last one is current.
    """
    counts = RT.rating_counts(_ratings_stream(spark, source, files_per_trigger))
    store = BatchStore(spark, root + "/counts", COUNTS_SCHEMA, latest_per_key(["movieId", "rating"]))
    run_available(counts.writeStream.outputMode("update").foreachBatch(store.add), root + "/checkpoint")
    return store.rows().drop("epoch")


def ratings_histogram_stream(spark: SparkSession, folder: str, root: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Per-film, per-value rating counts maintained from the ratings stream."""
    source = inputs.table_path(folder, inputs.RATINGS)
    root = root or job_root(spark, "ratings_histogram_stream", source)
    return running_rating_counts(spark, source, root, files_per_trigger)


def append_typed_ratings(spark: SparkSession, source: str, root: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Append typed ratings to a Parquet store with the exactly-once file sink."""
    ratings = RT.typed_ratings(_ratings_stream(spark, source, files_per_trigger)).select(
        "userId", "movieId", "rating", "timestamp")
    store = root + "/ratings"
    run_available(ratings.writeStream.format("parquet").option("path", store), root + "/checkpoint")
    return spark.read.parquet(store)


def ratings_load_stream(spark: SparkSession, folder: str, root: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The ratings store after appending every arrived batch exactly once."""
    source = inputs.table_path(folder, inputs.RATINGS)
    root = root or job_root(spark, "ratings_load_stream", source)
    return append_typed_ratings(spark, source, root, files_per_trigger)


def first_records_stream(spark: SparkSession, source: str, root: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep the first film record per IMDb id from a stream of record files, with the batch it came in (``epoch``).

    Each micro-batch stores its own first records; the first of those by
    (source_file, position) is current, whatever the arrival order. No text is held in
    streaming state.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    store = BatchStore(spark, root + "/kept", KEPT_SCHEMA, W.first_per_id)
    run_available(reader.parquet(stream_path(source)).writeStream.foreachBatch(
        lambda records, epoch: store.add(W.first_film_records(records), epoch)), root + "/checkpoint")
    return store.rows()


def typed_from_kept(kept: DataFrame) -> DataFrame:
    """The typed film table from the kept first records; pruning looks at all of them."""
    films = W.clean_fields(W.parsed(kept))
    return W.typed_films(films, W.kept_fields(films))


def wiki_films_stream(spark: SparkSession, folder: str, root: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The typed, deduplicated film table maintained from a stream of record files."""
    source = inputs.table_path(folder, inputs.WIKI)
    root = root or job_root(spark, "wiki_films_stream", source)
    return typed_from_kept(first_records_stream(spark, source, root, files_per_trigger).drop("epoch"))
