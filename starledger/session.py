"""Helpers for creating and configuring Spark sessions and running jobs."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_settings_lock = Lock()
_settings_ref_counts: Counter[tuple[int, str]] = Counter()


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for local mode. On a cluster, configure it through ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        # Listing a few hundred local folders on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
        # With small inputs, much of the runtime goes to building and compiling query plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("starledger")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session that shares the SparkContext and has an isolated copy of the configuration."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Cluster-level settings passed to a running session have no effect and cannot be set again.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    return cloned_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count needed to use all cores with at most ``rows_per_task`` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


@contextmanager
def preferred_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a SQL setting, unless the caller has already set it explicitly.

    Contexts are reference-counted and may overlap across threads; the last to exit unsets the key.
    """
    ref_key = (id(spark), key)
    with _settings_lock:
        is_managed = (
            ref_key in _settings_ref_counts or spark.conf.get(key, None) is None
        )
        if is_managed:
            _settings_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _settings_ref_counts[ref_key] -= 1
                if not _settings_ref_counts[ref_key]:
                    del _settings_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently, up to ``at_once`` if set, and return results in order.

    This overlaps one action's final tasks with the next one's first tasks. All actions run to
    completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        with_job_properties = inheritable_thread_target(spark)
        futures = [pool.submit(with_job_properties(action)) for action in actions]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
