"""Working folders on shared storage, and helpers that materialize DataFrames for reuse."""

import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barspark.runtime import files
from barspark.runtime.settings import enabled

# Writes a DataFrame to shared storage and returns a DataFrame backed by the written files.
Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only.

    On a cluster, a ``file:`` path is rejected unless the executors confirm it is a shared mount.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not sc.master.startswith("local") and not (
        checkpoint_dir and is_shared(spark, checkpoint_dir)
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barspark-"))
    return sc.getCheckpointDir()


@cache
def is_shared(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is remote, or a probe created in it is visible to all tasks."""
    file_system, probe = files.resolve_hadoop_path(
        spark, f"{folder}/barspark-probe-{uuid4().hex}"
    )
    if file_system.getUri().getScheme() != "file":
        return True
    probe_path = file_system.makeQualified(probe).toUri().getPath()

    def emit_if_probe_missing(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch for batch in batches if not os.path.isdir(probe_path))

    file_system.mkdirs(probe)
    try:
        probe_df = spark.range(spark.sparkContext.defaultParallelism)
        return probe_df.mapInArrow(emit_if_probe_missing, probe_df.schema).count() == 0
    finally:
        file_system.delete(probe, True)


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{get_shared_root(spark)}/barspark-{label}-{uuid4().hex}"


@contextmanager
def transient_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder path on shared storage, and delete the folder on exit."""
    folder = new_folder_path(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to shared storage and read them back, truncating their lineage.

    The upstream shuffle files are no longer needed afterwards, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    folder = folder or new_folder_path(spark, "staged")
    with enabled(spark, _SHUFFLE_CLEANUP):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames in a temporary folder, which is deleted on exit."""
    with transient_folder(spark, "staged") as folder:
        yield lambda rows: stage(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage rows for reuse by multiple writes within the ``with`` block."""
    with staging(rows.sparkSession) as stage_fn:
        yield stage_fn(rows)
