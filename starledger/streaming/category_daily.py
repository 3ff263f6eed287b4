"""Streaming aggregation of daily submissions, ratings and late arrivals per main category."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.joins import fits_broadcast
from starledger.operators.products import join_metadata
from starledger.operators.validation import Admission
from starledger.sources import tables
from starledger.sources.scratch import materialized
from starledger.sources.warehouse import Warehouse
from starledger.streaming.micro_batches import (
    update_running_totals,
    for_each_batch,
    stream_state,
)

# Deduplication key: rows that match on these columns are duplicates of the same submission.
SUBMISSION_KEY = ("user_id", "asin", "parent_asin", "timestamp", "rating")
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_TABLE = tables.FEED_CATEGORY_DAILY
_GROUP_KEYS = ("date_str", "main_category")


def start_category_daily(
    warehouse: Warehouse,
    feed: DataFrame,
    admission: Admission,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains the daily table, using categories from the product labels table.

    Duplicates can arrive arbitrarily late, so no watermark is set. The state store keeps one small
    entry per submission on disk; each micro-batch accesses only the entries for its own keys.
    """
    can_broadcast: dict[frozenset[str], bool] = {}

    def process_batch(submissions_df: DataFrame, batch_id: int) -> None:
        with materialized(
            _compute_deltas(submissions_df), "daily-changes"
        ) as deltas_df:
            labels_df = warehouse.read_files(tables.PRODUCT_LABELS)
            if (version := frozenset(labels_df.inputFiles())) not in can_broadcast:
                can_broadcast[version] = fits_broadcast(labels_df)
            enriched_df = join_metadata(
                deltas_df,
                labels_df,
                spread_by=("date_str",),
                fits=can_broadcast[version],
            )
            measures_df = enriched_df.select(
                *_GROUP_KEYS, "submissions", "rating_sum", "late_submissions"
            )
            state_dir = stream_state(warehouse, _TABLE.name, "totals")
            totals_df = update_running_totals(
                state_dir, measures_df, _GROUP_KEYS, batch_id
            )
        warehouse.write(
            _TABLE,
            totals_df.withColumn(
                "avg_rating", F.try_divide("rating_sum", "submissions")
            ),
        )
        warehouse.refresh(_TABLE)

    warehouse.create_if_missing(_TABLE)
    valid_df = admission.valid(admission.observe_dropped(feed))
    return for_each_batch(
        _track_submissions(valid_df), process_batch, warehouse, _TABLE.name, interval
    )


def _track_submissions(valid_df: DataFrame) -> DataFrame:
    """Deduplicate each micro-batch's submissions, flagging first arrivals and first on-time arrivals.

    In a streaming query, ``current_timestamp`` is the micro-batch start time and is stable across
    retries, so it identifies the batch. An arrival is the first if its min and max batch timestamps
    both equal the current one. An aggregation is used instead of ``dropDuplicates`` because it
    combines duplicates before the shuffle, and because an on-time duplicate may be read after a late one.
    """
    batch_ts = F.current_timestamp()
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("review_time")
    is_on_time = delay_micros <= LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1)
    seen_at_columns = {
        "first_seen": batch_ts,
        "first_seen_timely": F.when(is_on_time, batch_ts),
    }
    seen_ranges_df = (
        valid_df.withColumns(seen_at_columns)
        .groupBy(*SUBMISSION_KEY, "date_str")
        .agg(
            *(F.array(F.min(name), F.max(name)).alias(name) for name in seen_at_columns)
        )
    )
    current_batch_range = F.array(batch_ts, batch_ts)
    return seen_ranges_df.withColumns(
        {name: F.col(name) == current_batch_range for name in seen_at_columns}
    )


def _compute_deltas(submissions_df: DataFrame) -> DataFrame:
    """Compute daily deltas per parent product. A submission counts as late until an on-time record is seen."""
    return submissions_df.groupBy("date_str", "parent_asin").agg(
        F.count_if("first_seen").alias("submissions"),
        F.sum(F.when(F.col("first_seen"), F.col("rating"))).alias("rating_sum"),
        (F.count_if("first_seen") - F.count_if("first_seen_timely")).alias(
            "late_submissions"
        ),
    )
