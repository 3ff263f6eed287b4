"""Reprocess quarantined reviews, typically once their date is no longer in the future."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import schemas
from starledger.operators.unions import union_all
from starledger.operators.validation import split_valid, validate_reviews
from starledger.plans.merge import DownstreamCallback, stage_merge
from starledger.session import create_local_df
from starledger.sources import tables
from starledger.sources.parquet import build_partition_filter, collect_partitions
from starledger.sources.rewrite import Rewrite, rewriting
from starledger.sources.tables import Table
from starledger.sources.warehouse import Warehouse


def replay_quarantine(
    warehouse: Warehouse, as_of: datetime, downstream: DownstreamCallback | None = None
) -> DataFrame:
    """Revalidate the full-load and delivery quarantines, and merge reviews that now pass into silver.

    The rest stay quarantined with their current validation error. Returns ``released_rows`` per month.
    """
    released_counts = []
    with rewriting(warehouse) as rewrite:
        quarantine_tables = filter(
            warehouse.has, (tables.QUARANTINE, tables.DELIVERY_QUARANTINE)
        )
        if released_dfs := [
            _stage_quarantine_release(rewrite, table, as_of)
            for table in quarantine_tables
        ]:
            released_df = union_all(released_dfs)
            released_counts = released_df.groupBy(*schemas.MONTH).count().collect()
            stage_merge(rewrite, released_df, downstream)
    return create_local_df(
        warehouse.spark, released_counts, "year int, month int, released_rows bigint"
    )


def _stage_quarantine_release(
    rewrite: Rewrite, table: Table, as_of: datetime
) -> DataFrame:
    """Stage the quarantine partitions changed by revalidation, and return the reviews that are now valid."""
    partition_cols = table.partition_by
    quarantine_df = rewrite.read(table).withColumns(
        {"was_in": F.struct(*partition_cols), "was_for": F.col("validation_error")}
    )
    validated_df = validate_reviews(quarantine_df, as_of)
    valid_df, rejected_df = split_valid(validated_df)
    error_changed = ~F.col("validation_error").eqNullSafe(F.col("was_for"))
    old_partitions_df = validated_df.filter(error_changed).select("was_in.*")
    new_partitions_df = rejected_df.filter(error_changed).select(*partition_cols)
    if partitions := collect_partitions(
        old_partitions_df.union(new_partitions_df), partition_cols
    ):
        rewrite.replace_partitions(
            table,
            partitions,
            rejected_df.filter(build_partition_filter(partition_cols, partitions)),
        )
    return valid_df.select(*schemas.CLEAN)
