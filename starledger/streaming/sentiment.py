"""Streaming sentiment scoring for incoming reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.sentiment import SentimentModel, score_sentiment
from starledger.operators.silver import standardize_text
from starledger.operators.validation import Admission
from starledger.sources import tables
from starledger.sources.scratch import cache_stage
from starledger.sources.warehouse import Warehouse
from starledger.streaming.micro_batches import for_each_batch

_TABLE = tables.FEED_SENTIMENT


def start_sentiment(
    warehouse: Warehouse,
    feed: DataFrame,
    admission: Admission,
    model: SentimentModel,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every valid feed row with its sentiment, scored by the same code as in batch jobs.

    Each micro-batch overwrites its own partition, so retries are idempotent.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch: a model may scan it twice, which would double-count the dropped rows.
        with cache_stage(batch_df, f"feed batch {batch_id}") as valid_df:
            scored_df = score_sentiment(standardize_text(valid_df), model)
            warehouse.store(
                _TABLE,
                scored_df.withColumn("batch_id", F.lit(batch_id)),
                "dynamic",
                layout="as is",
            )

    warehouse.create_if_missing(_TABLE)
    return for_each_batch(
        admission.valid(admission.observe_dropped(feed)),
        append_batch,
        warehouse,
        _TABLE.name,
        interval,
    )
