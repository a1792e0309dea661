"""Session-level settings the jobs read rather than hard-code."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


WAREHOUSE_KEY = "spark.sql.warehouse.dir"
WAREHOUSE_SUBDIR = "_scour_work"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their durable intermediate tables, streaming checkpoints and
    default outputs below it, so that on a cluster they land on storage every
    executor can reach and that survives the loss of any one machine. When the
    setting is absent the session's warehouse folder is used instead, but not a
    machine-local one on a cluster, where each executor would write to its own disk.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get(WAREHOUSE_KEY, None)
        if not warehouse:
            raise RuntimeError(f"neither {CHECKPOINT_KEY} nor {WAREHOUSE_KEY} is set")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share; {warehouse} is local")
        root = warehouse.rstrip("/") + "/" + WAREHOUSE_SUBDIR
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, e.g. ``work_path(spark, 'catalogue', 'movies')``."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path` but unique for this call, for one-off outputs."""
    return work_path(spark, *parts, uuid.uuid4().hex)
