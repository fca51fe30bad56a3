"""Session settings shared by every job.

Jobs run in a child session (``SparkSession.newSession``) so that their SQL
settings and temporary views never leak into the caller's session, while the
SparkContext, executors and cache are shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

# Settings every job relies on.  Timestamps in the sources carry no zone and
# are read as UTC wall time, so the session zone is pinned.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins hash their smaller side where each of its partitions is small, so that the
    # wide rows of a layer are streamed instead of sorted, which spills on large tables.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Layers are written once and mostly text: zstd takes far less room than snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Layer tables are partitioned by a handful of values (valid/quarantined,
    # a date); concurrent writers per task avoid sorting every row by them.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def job_session(spark: SparkSession) -> SparkSession:
    """Open an isolated session for one job, sharing the caller's context."""
    child = spark.newSession()
    for key, value in JOB_SETTINGS.items():
        child.conf.set(key, value)
    # Runtime settings the caller tuned (for example shuffle partitions) carry over.
    for key in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
                "spark.sql.autoBroadcastJoinThreshold"):
        value = spark.conf.get(key, None)
        if value is not None:
            child.conf.set(key, value)
    return child


T = TypeVar("T")


def in_parallel(tasks: list[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent Spark actions from several threads, so their jobs are
    scheduled side by side instead of one after another.  Results keep the
    order of ``tasks``; the first error is raised after all tasks finish."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for tables and checkpoints.

    The folder named by ``spark.checkpoint.dir`` is used.  Only a local-mode
    session without that setting gets a fresh temporary folder, because there
    the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh, empty workspace folder for one pipeline run."""
    return f"{shared_folder(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
