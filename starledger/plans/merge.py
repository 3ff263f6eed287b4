"""Upsert incoming reviews into the silver table.

A merge writes only the changed reviews, which are compacted into their month partitions once enough
have accumulated. Merges are idempotent and deliveries can arrive in any order, because conflict
resolution never depends on arrival order.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.key_filter import split_by_keys, filter_by_keys
from starledger.operators.silver import get_latest_versions, get_upsert_records
from starledger.operators.validation import Admission, split_valid
from starledger.schemas import MONTH, REVIEW_KEY
from starledger.session import run_concurrently
from starledger.sources import tables
from starledger.sources.parquet import (
    Partition,
    build_partition_filter,
    collect_partitions,
)
from starledger.sources.rewrite import Rewrite, finish_interrupted_rewrite, rewriting
from starledger.sources.scratch import materialized
from starledger.sources.warehouse import Warehouse

_KEY = list(REVIEW_KEY)


@dataclass(frozen=True)
class MergeChanges:
    """The change set produced by a merge.

    ``rows`` holds the upserted silver rows, with the previous version's month in ``replaces``.
    ``months`` and ``parents`` are those in which a review is added or removed. ``groups`` holds the
    month, parent and variant of each addition and removal.
    """

    rows: DataFrame
    months: set[Partition]
    parents: DataFrame
    groups: DataFrame


DownstreamCallback = Callable[[Rewrite, MergeChanges], None]


def upsert_silver(
    warehouse: Warehouse,
    validated_df: DataFrame,
    delivery_name: str,
    downstream: DownstreamCallback | None = None,
) -> None:
    """Upsert a delivery's valid reviews into silver and quarantine the rest under ``delivery_name``.

    ``validated_df`` is the output of :meth:`Admission.check`. ``downstream`` may stage tables that
    depend on silver, which are then committed together with it.
    """
    valid_df, rejected_df = split_valid(validated_df)

    def merge_valid() -> None:
        with rewriting(warehouse) as rewrite:
            stage_merge(rewrite, valid_df, downstream)

    def quarantine_rejected() -> None:
        quarantine_df = rejected_df.withColumn("delivery", F.lit(delivery_name))
        warehouse.store(tables.DELIVERY_QUARANTINE, quarantine_df, "dynamic")

    warehouse.create_if_missing(tables.SILVER)
    finish_interrupted_rewrite(warehouse)
    run_concurrently(warehouse.spark, merge_valid, quarantine_rejected)


def upsert_feed(warehouse: Warehouse, feed_df: DataFrame, admission: Admission) -> None:
    """Upsert a feed one batch at a time, in ascending ``batch_no`` order."""
    validated_df = admission.check(feed_df)
    for (batch_no,) in sorted(collect_partitions(feed_df, ["batch_no"])):
        upsert_silver(
            warehouse,
            validated_df.filter(F.col("batch_no") == batch_no),
            f"batch-{batch_no}",
        )


def stage_merge(
    rewrite: Rewrite, valid_df: DataFrame, downstream: DownstreamCallback | None = None
) -> None:
    """Stage upserts to silver and invoke ``downstream``. Both are skipped if nothing changes."""
    with _resolve_upserts(
        rewrite.read(tables.SILVER), get_latest_versions(valid_df)
    ) as resolved_df:
        old_groups_df = resolved_df.filter("rival IS NOT NULL").select(
            "rival.parent_asin", "asin", "rival.month.*"
        )
        affected_df = resolved_df.select("parent_asin", "asin", *MONTH).union(
            old_groups_df
        )
        if months := collect_partitions(affected_df, MONTH):
            upserts_df = resolved_df.withColumn("replaces", F.col("rival.month")).drop(
                "rival"
            )
            rewrite.upsert(tables.SILVER, upserts_df)
            if downstream:
                downstream(
                    rewrite,
                    MergeChanges(
                        upserts_df,
                        months,
                        affected_df.select("parent_asin").distinct(),
                        affected_df,
                    ),
                )


@contextmanager
def _resolve_upserts(stored: DataFrame, incoming: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows to upsert, with the existing version's timestamp, parent and month in ``rival``.

    Timestamps resolve almost all conflicts, so the full table scan reads only the key and those
    columns. Full rows are compared only to break timestamp ties, and only in months that have ties.
    """
    existing_df = filter_by_keys(stored, incoming, _KEY).select(
        *_KEY,
        F.struct("timestamp", "parent_asin", F.struct(*MONTH).alias("month")).alias(
            "rival"
        ),
    )
    is_newer = F.col("rival").isNull() | (F.col("timestamp") > F.col("rival.timestamp"))
    is_tied = F.col("timestamp") == F.col("rival.timestamp")
    with materialized(
        incoming.join(existing_df, _KEY, "left"), "incoming"
    ) as candidates_df:
        tied_df = candidates_df.filter(is_tied)
        tie_partitions_df = stored.filter(
            build_partition_filter(MONTH, collect_partitions(tied_df, MONTH))
        )
        tie_upserts_df = get_upsert_records(
            split_by_keys(tie_partitions_df, tied_df, _KEY)[0], tied_df
        ).drop("replaced")
        with materialized(tie_upserts_df, "tie-winners") as resolved_ties_df:
            yield candidates_df.filter(is_newer).unionByName(resolved_ties_df)
