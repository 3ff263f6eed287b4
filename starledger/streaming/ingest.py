"""Streaming ingestion that parses, cleans and validates incoming review files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.validation import Admission, split_valid
from starledger.session import run_concurrently
from starledger.sources import files, tables
from starledger.sources.parquet import write_partitioned
from starledger.sources.scratch import materialized
from starledger.sources.tables import Table
from starledger.sources.warehouse import Warehouse
from starledger.streaming.micro_batches import for_each_batch, stream_state

_JOB = "ingest"
_TABLES = (tables.INGESTED_REVIEWS, tables.INGESTED_REJECTS)


def start_ingest(
    warehouse: Warehouse,
    reviews_df: DataFrame,
    admission: Admission,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends valid and rejected reviews to separate tables, without deduplication.

    Each micro-batch is parsed once and staged for both tables, then the staged files are moved into
    place. Retrying an already staged batch moves only the remaining files, which guarantees
    exactly-once writes.
    """
    spark = warehouse.spark
    get_state_path = partial(stream_state, warehouse, _JOB)

    def write_staging(table: Table, df: DataFrame) -> None:
        write_partitioned(
            df.select(*table.schema), get_state_path(table.name), table.partition_by
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            files.read_record(spark, get_state_path("staged.json")).get("batch_id")
            != batch_id
        ):
            with materialized(batch_df, "parsed-reviews") as raw_df:
                validated_df = admission.pinned().check(raw_df)
                write_tasks = [
                    partial(write_staging, *args)
                    for args in zip(_TABLES, split_valid(validated_df))
                ]
                run_concurrently(
                    spark, *write_tasks, partial(admission.log_dropped, raw_df)
                )
            files.write_record(
                spark, get_state_path("staged.json"), {"batch_id": batch_id}
            )
        for table in _TABLES:
            files.publish_files(
                spark, get_state_path(table.name), warehouse.path(table)
            )
            warehouse.refresh(table)

    for table in _TABLES:
        warehouse.create_if_missing(table)
    return for_each_batch(reviews_df, process_batch, warehouse, _JOB, interval)
