"""Shared streaming utilities: source readers, query lifecycle and fault-tolerant running totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger import schemas
from starledger.operators.validation import DROPPED_METRIC, log_dropped_reviews
from starledger.session import preferred_setting
from starledger.sources.json_lines import parse_lines
from starledger.sources.parquet import write_table
from starledger.sources.warehouse import Warehouse

# A backlog is processed in micro-batches of roughly this size, each committed independently.
BYTES_PER_BATCH = 64 * 2**30
_ROCKSDB_STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def read_feed_stream(
    spark: SparkSession, path: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the review feed as a stream from a directory of Parquet files."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.FEED))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def read_review_stream(
    spark: SparkSession, path: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a directory of JSON Lines files as a stream using the 10-field review schema."""
    lines_df = spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(path)
    return parse_lines(lines_df, schemas.REVIEW)


def stream_state(warehouse: Warehouse, job: str, part: str) -> str:
    """Return the path to one part of a streaming job's state. All parts must be kept or reset together."""
    return warehouse.state_path(f"streams/{job}/{part}")


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    job: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a checkpointed query that calls ``process_batch`` with each micro-batch and its ID.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent. With a
    trigger ``interval`` such as ``"5 minutes"`` the query runs indefinitely; without one it processes
    all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with preferred_setting(stream_df.sparkSession, *_ROCKSDB_STATE_STORE_CONF):
        return writer.option(
            "checkpointLocation", stream_state(warehouse, job, "checkpoint")
        ).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, logging dropped reviews. If one fails, stop the rest and re-raise."""
    try:
        active_queries, last_logged_timestamps = list(queries), [""] * len(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
            last_logged_timestamps = list(
                map(_log_dropped, queries, last_logged_timestamps)
            )
    finally:
        for query in queries:
            query.stop()


def _log_dropped(job: StreamingQuery, since: str) -> str:
    """Log dropped review counts for batches after ISO timestamp ``since``; return the latest batch timestamp."""
    until = last_progress.timestamp if (last_progress := job.lastProgress) else since
    if until > since:
        for progress in job.recentProgress:
            if (
                since < progress.timestamp <= until
                and DROPPED_METRIC in progress.observedMetrics
            ):
                log_dropped_reviews(progress.observedMetrics[DROPPED_METRIC].reviews)
    return until


def update_running_totals(
    state_dir: str, deltas_df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Add a batch's deltas to the running totals per key and return the updated totals.

    Batches alternate between two subdirectories. Each batch reads the previous batch's output
    without modifying it, so retries are idempotent.
    """
    spark = deltas_df.sparkSession
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in keys
    ]
    reader = spark.read.schema(deltas_df.groupBy(*keys).agg(*sum_exprs).schema)
    if batch_id > 0:
        deltas_df = deltas_df.unionByName(
            reader.parquet(f"{state_dir}/{(batch_id - 1) % 2}")
        )
    write_table(deltas_df.groupBy(*keys).agg(*sum_exprs), f"{state_dir}/{batch_id % 2}")
    return reader.parquet(f"{state_dir}/{batch_id % 2}")
