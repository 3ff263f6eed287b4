"""Streaming monthly review statistics, where an edited review retracts its previous version."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starledger.operators.cleaning import add_calendar, parse_review_time
from starledger.operators.silver import VERSION_ORDER
from starledger.operators.validation import Admission
from starledger.schemas import MONTH, REVIEW_KEY
from starledger.sources import tables
from starledger.sources.warehouse import Warehouse
from starledger.streaming.micro_batches import (
    update_running_totals,
    for_each_batch,
    stream_state,
)

_TABLE = tables.FEED_MONTHLY_STATS
# Versions that tie through helpful_vote produce the same statistics, so later tiebreakers are not needed.
_TRACKED_VERSION_COLUMNS = list(
    VERSION_ORDER[: VERSION_ORDER.index("helpful_vote") + 1]
)
# Python is called once per state key, so reviews are bucketed. Changing this number invalidates checkpoints.
_STATE_BUCKETS = 2**14


def start_monthly_stats(
    warehouse: Warehouse,
    feed: DataFrame,
    admission: Admission,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain monthly statistics over the latest version of each review, including late arrivals.

    The on-disk state store holds three numbers per review, bucketed by a hash of the review key.
    Each micro-batch reads only the buckets containing its reviews, once per bucket.
    """

    def update_stats(changelog_df: DataFrame, batch_id: int) -> None:
        state_dir = stream_state(warehouse, _TABLE.name, "totals")
        totals_df = update_running_totals(
            state_dir, _compute_measure_deltas(changelog_df), MONTH, batch_id
        )
        avg_rating = F.col("rating_sum") / F.col("total_reviews")
        warehouse.write(
            _TABLE,
            totals_df.where(F.col("total_reviews") > 0).withColumn(
                "avg_rating", avg_rating
            ),
        )
        warehouse.refresh(_TABLE)

    warehouse.create_if_missing(_TABLE)
    valid_df = admission.valid(admission.observe_dropped(feed))
    return for_each_batch(
        _build_version_changelog(valid_df),
        update_stats,
        warehouse,
        _TABLE.name,
        interval,
    )


def _build_version_changelog(valid_df: DataFrame) -> DataFrame:
    """Emit each review's new latest version with ``sign`` 1 and retract the superseded one with -1."""
    output_columns = pd.Index(["sign", *_TRACKED_VERSION_COLUMNS])
    key_len = len(REVIEW_KEY)

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep each review's latest version per batch before the shuffle, to limit skew from hot keys."""
        for batch in batches:
            yield batch.sort_values(_TRACKED_VERSION_COLUMNS).drop_duplicates(
                list(REVIEW_KEY), keep="last"
            )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = (
            {row[:key_len]: row[key_len:] for row in zip(*state.get)}
            if state.exists
            else {}
        )
        updates = {}
        for batch in batches:
            for _bucket, *row in batch.to_numpy().tolist():
                key, version = tuple(row[:key_len]), tuple(row[key_len:])
                if version > (updates.get(key) or stored.get(key, ())):
                    updates[key] = version
        if updates:
            state.update(
                tuple(
                    map(
                        list,
                        zip(
                            *(
                                key + version
                                for key, version in (stored | updates).items()
                            )
                        ),
                    )
                )
            )
            retractions = [(-1, *stored[key]) for key in updates if key in stored]
            yield pd.DataFrame(
                [(1, *version) for version in updates.values()] + retractions,
                columns=output_columns,
            )

    versions_df = valid_df.select(*REVIEW_KEY, *_TRACKED_VERSION_COLUMNS)
    version_ddl = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in versions_df.select(_TRACKED_VERSION_COLUMNS).dtypes
    )
    state_ddl = ", ".join(
        f"`{name}` array<{dtype}>" for name, dtype in versions_df.dtypes
    )
    return (
        versions_df.mapInPandas(deduplicate_batches, versions_df.schema)
        .select(
            F.pmod(F.xxhash64(*REVIEW_KEY), F.lit(_STATE_BUCKETS)).alias("bucket"), "*"
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            f"sign int, {version_ddl}",
            state_ddl,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _compute_measure_deltas(changelog_df: DataFrame) -> DataFrame:
    """Return signed deltas for each version's own month: new versions add, retracted versions subtract."""
    sign = F.col("sign")
    return add_calendar(parse_review_time(changelog_df)).select(
        *MONTH,
        sign.alias("total_reviews"),
        (sign * F.col("rating").cast("double")).alias("rating_sum"),
        (sign * F.col("helpful_vote")).alias("total_helpful_votes"),
    )
