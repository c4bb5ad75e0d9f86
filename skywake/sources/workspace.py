"""Materialize intermediate results to shared storage so that they survive executor failures."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skywake.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only local mode, where all executors share a machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skywake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the checkpoint directory for one job run."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage and return the result."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. ``path`` defaults to
    a unique path under the checkpoint directory. The write fails if the path already exists.
    """
    spark = df.sparkSession
    path = path or new_run_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, path: str | None = None) -> DataFrame:
    """Run :func:`materialize_to_parquet` with shuffle file cleanup enabled.

    The shuffle files are never read again, but would otherwise remain until garbage collection.
    Removing them limits peak disk usage to that of the largest step rather than all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_to_parquet(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes temporary tables with :func:`settled`.

    The tables are written to a new, randomly named directory that is deleted on exit.
    """
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    scratch_name = f"scratch-{uuid.uuid4().hex}"
    checkpoint_dir.create(scratch_name)
    try:
        yield lambda df: settled(
            df, checkpoint_dir.child(f"{scratch_name}/{uuid.uuid4().hex}")
        )
    finally:
        checkpoint_dir.remove(scratch_name)
