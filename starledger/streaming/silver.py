"""Streaming upserts from the review feed into the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.validation import Admission
from starledger.plans.merge import DownstreamCallback, upsert_silver
from starledger.sources import tables
from starledger.sources.scratch import cache_stage
from starledger.sources.warehouse import Warehouse
from starledger.streaming.micro_batches import for_each_batch


def start_silver(
    warehouse: Warehouse,
    feed: DataFrame,
    admission: Admission,
    interval: str | None = None,
    downstream: DownstreamCallback | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into silver and any ``downstream`` tables, and quarantine invalid rows.

    The table itself holds the state, so there is no watermark and late reviews are never dropped.
    The checkpoint is tied to the table generation: after a rebuild, the feed is replayed from the start.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cache_stage(batch_df, f"feed batch {batch_id}") as checked_df:
            upsert_silver(warehouse, checked_df, f"stream-{batch_id}", downstream)

    warehouse.create_if_missing(tables.SILVER)
    job_name = f"{tables.SILVER.name}/{warehouse.generation(tables.SILVER)}"
    return for_each_batch(
        admission.check(admission.observe_dropped(feed)),
        upsert_batch,
        warehouse,
        job_name,
        interval,
    )
