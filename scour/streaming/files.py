"""File-stream helpers shared by the streaming jobs.

A job's stored rows lie in two kinds of Parquet folders below one path. Each
batch writes what it found as a part of its own; every ``MERGE_EVERY`` batches,
all rows so far are also combined into a whole. Folders are numbered in a ring
and used again, so the store holds two wholes and a fixed number of parts
however many batches arrive. A retried batch replaces its own part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.session import work_path

#: Batches between two wholes.
MERGE_EVERY = 32


def stream_path(path: str) -> str:
    """A path a file stream can watch, for a table folder or a single table file.

    The file source needs a folder or a glob; turning the last character into a
    one-character class makes a glob that matches exactly the given path.
    """
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's checkpoint and stored output, one per source path."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then stops; wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All Parquet files below ``path``; no rows before the first is written."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


class BatchStore:
    """Rows that batches add to, combined by ``combine`` into one current table.

    ``combine`` takes rows with their batch in ``epoch`` and returns rows of the same
    columns. Applied to its own results and later rows, it must give what it gives for all
    rows at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame],
                 merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.combine, self.merge_every = spark, path, combine, merge_every
        self.schema = schema + ", epoch BIGINT"

    def _whole(self, folder: str) -> DataFrame:
        return _read(self.spark, f"{self.path}/wholes{folder}", self.schema + ", upto BIGINT")

    def _parts(self) -> DataFrame:
        return _read(self.spark, f"{self.path}/parts", self.schema)

    def rows(self) -> DataFrame:
        """The current table, each row with the batch that it comes from in ``epoch``."""
        whole, parts = self._whole(""), self._parts()
        upto = whole.agg(F.max("upto")).first()[0]
        if upto is not None:
            parts = whole.filter(F.col("upto") == upto).drop("upto").unionByName(parts.filter(F.col("epoch") > upto))
        return self.combine(parts)

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Store what batch number ``epoch`` found; batches are numbered from 0 without gaps."""
        # The ring is twice as long as needed, so a table read earlier stays readable for some batches.
        own = f"{self.path}/parts/{epoch % (2 * self.merge_every)}"
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(own)
        turn, place = divmod(epoch, self.merge_every)
        if place == self.merge_every - 1:
            rows = self._parts().filter(F.col("epoch").between(epoch - place, epoch))
            if turn:
                rows = self._whole(f"/{(turn - 1) % 2}").drop("upto").unionByName(rows)
            merged = self.combine(rows).withColumn("upto", F.lit(epoch).cast("bigint"))
            merged.write.mode("overwrite").parquet(f"{self.path}/wholes/{turn % 2}")


def latest_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine rows by keeping each key's row of its last batch."""
    def combine(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("epoch")).alias("_last")).select(*keys, "_last.*")

    return combine
