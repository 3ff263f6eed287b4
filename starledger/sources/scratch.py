"""Materialize and cache intermediate results for reuse by downstream steps.

Scratch data is stored under ``spark.checkpoint.dir``, which is accessible to all executors and
survives executor loss.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starledger.session import is_local
from starledger.sources.files import ManagedFolder

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    folder = ManagedFolder(spark, shared_root(spark), label)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to Parquet and truncate its lineage, for results that are read lazily later."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def materialized(
    df: DataFrame,
    label: str,
    rows_per_file: int = 0,
    read_by: SparkSession | None = None,
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the checkpoint when the ``with`` block exits.

    If set, ``rows_per_file`` limits the number of rows per file, and ``read_by`` is the session
    that reads the checkpoint back, using its own config.
    """
    folder = ManagedFolder(df.sparkSession, shared_root(df.sparkSession), label)
    try:
        yield _write_and_read(df, folder.path, rows_per_file, read_by)
    finally:
        folder.remove()


class RollingCheckpoint:
    """Truncates lineage in an iterative computation, retaining only the latest checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ManagedFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, which must not be in use elsewhere."""
        folder = ManagedFolder(
            df.sparkSession, shared_root(df.sparkSession), self._label
        )
        folder.remove_at_exit()
        checkpoint_df = _write_and_read(df, folder.path)
        self.close()
        self._folder = folder
        return checkpoint_df

    def close(self) -> None:
        """Delete the latest checkpoint without waiting for application exit."""
        if self._folder:
            self._folder.remove()


@contextmanager
def cache_stage(
    df: DataFrame, label: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context and log its row count.

    Lost cache blocks are recomputed, so the inputs must not change while the context is open.
    """
    cached_df = df.persist(level)
    try:
        log.info("%s holds %d rows", label, cached_df.count())
        yield cached_df
    finally:
        cached_df.unpersist()


def _write_and_read(
    df: DataFrame,
    folder: str,
    rows_per_file: int = 0,
    read_by: SparkSession | None = None,
) -> DataFrame:
    path = f"{folder}/rows"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return (read_by or df.sparkSession).read.schema(df.schema).parquet(path)
