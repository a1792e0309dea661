"""Incremental maintenance of stored tables as new input files arrive.

Both jobs consume new files through a file stream, whose checkpoint records
which files were applied. What a batch changes is stored as a part of its own
and combined on reading (see :mod:`scour.streaming.files`), so applying a batch
twice or rerunning after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.plans import inputs
from scour.plans import metadata as M
from scour.plans import movies as MV
from scour.plans import ratings as RT
from scour.plans import wiki as W
from scour.sources.tables import METADATA_SCHEMA, RATINGS_SCHEMA
from scour.streaming.files import MERGE_EVERY, BatchStore, job_root, latest_per_key, run_available, stream_path
from scour.streaming.streams import COUNTS_SCHEMA, first_records_stream

STATE_SCHEMA = "job STRING, wiki_epoch BIGINT, meta_epoch BIGINT, kept STRING"


def summed_counts(rows: DataFrame) -> DataFrame:
    """Counts of several batches added up by film and rating value."""
    return rows.groupBy("movieId", "rating").agg(F.sum("count").alias("count"), F.max("epoch").alias("epoch"))


def fold_rating_batches(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                        merge_every: int = MERGE_EVERY) -> DataFrame:
    """Add each new batch of rating files to the stored counts; returns the current counts."""
    store = BatchStore(spark, root + "/counts", COUNTS_SCHEMA, summed_counts, merge_every)
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(stream_path(source))
    run_available(stream.writeStream.foreachBatch(
        lambda ratings, epoch: store.add(RT.rating_counts(ratings), epoch)), root + "/checkpoint")
    return store.rows().drop("epoch")


def rating_counts_merge(spark: SparkSession, folder: str, root: str | None = None, files_per_trigger: int | None = None,
                        merge_every: int = MERGE_EVERY) -> DataFrame:
    """Stored per-film, per-value counts covering every applied ratings batch exactly once."""
    source = inputs.table_path(folder, inputs.RATINGS)
    root = root or job_root(spark, "rating_counts_merge", source)
    return fold_rating_batches(spark, source, root, files_per_trigger, merge_every)


def all_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows of all batches."""
    return rows


def latest_films(rows: DataFrame) -> DataFrame:
    """All rows that each film's last batch stored."""
    last = rows.groupBy("imdb_id").agg(F.max("epoch").alias("epoch"))
    return rows.join(last, ["imdb_id", "epoch"], "left_semi")


def _collect_metadata(spark: SparkSession, source: str, root: str, files_per_trigger: int | None) -> DataFrame:
    """All metadata rows that arrived, with the batch they came in."""
    reader = spark.readStream.schema(METADATA_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    store = BatchStore(spark, root + "/rows", METADATA_SCHEMA, all_rows)
    run_available(reader.parquet(stream_path(source)).writeStream.foreachBatch(store.add), root + "/checkpoint")
    return store.rows()


def refresh_movies(spark: SparkSession, wiki_source: str, metadata_source: str, root: str,
                   files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Bring the stored movies table up to date with new record files and metadata rows.

    Films whose kept record changed, and those that new metadata rows name, are merged
    again and stored as a part of their own, which takes the place of their earlier rows;
    the files of other films stay. Every film is merged again only if the set of fields
    that survive the sparse-field rule changed. A rerun without new files parses and
    writes nothing.
    """
    states = BatchStore(spark, root + "/state", STATE_SCHEMA, latest_per_key(["job"]), merge_every)
    movies = BatchStore(spark, root + "/movies", MV.MOVIES_SCHEMA, latest_films, merge_every)
    last = states.rows().first()
    applied = (last.wiki_epoch, last.meta_epoch) if last else (-1, -1)

    records = first_records_stream(spark, wiki_source, root + "/wiki", files_per_trigger)
    metadata = _collect_metadata(spark, metadata_source, root + "/metadata", files_per_trigger)
    arrived = tuple(rows.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0] for rows in (records, metadata))
    if arrived != applied:
        films = W.clean_fields(W.parsed(records.drop("epoch")))
        kept = W.kept_fields(films)
        fields = ",".join(sorted(kept))
        typed, meta = W.typed_films(films, kept), M.clean_metadata(metadata.drop("epoch"))
        if last and fields == last.kept:
            changed = records.filter(F.col("epoch") > applied[0]).select("imdb_id").union(
                metadata.filter(F.col("epoch") > applied[1]).select("imdb_id")).distinct()
            typed, meta = (rows.join(changed, "imdb_id", "left_semi") for rows in (typed, meta))
        version = last.epoch + 1 if last else 0
        movies.add(MV.merged_movies(typed, meta), version)
        states.add(spark.createDataFrame([("movies", *arrived, fields)], STATE_SCHEMA), version)
    return movies.rows().select(*MV.MOVIES_COLUMNS)


def movies_refresh(spark: SparkSession, folder: str, root: str | None = None, files_per_trigger: int | None = None,
                   merge_every: int = MERGE_EVERY) -> DataFrame:
    """The stored movies table after applying all record and metadata files that arrived."""
    wiki_source = inputs.table_path(folder, inputs.WIKI)
    root = root or job_root(spark, "movies_refresh", wiki_source)
    return refresh_movies(spark, wiki_source, inputs.table_path(folder, inputs.METADATA), root, files_per_trigger,
                          merge_every)
