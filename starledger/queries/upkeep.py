"""Queries that load a warehouse and then run incremental updates and table maintenance."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.measures import total
from starledger.operators import silver
from starledger.operators.products import base_reviews
from starledger.operators.summaries import product_monthly, compute_control_totals
from starledger.operators.unions import union_with_source_label
from starledger.plans import (
    compaction,
    curated_zone,
    merge,
    processed_zone,
    refresh,
    relabel,
    replay,
)
from starledger.queries.dataset import ADMISSION, Dataset, create_scratch_warehouse
from starledger.schemas import MONTH
from starledger.session import run_concurrently
from starledger.sources import catalog, tables
from starledger.sources.json_lines import read_metadata
from starledger.sources.parquet import (
    WriteMode,
    build_partition_filter,
    collect_partitions,
)
from starledger.sources.rewrite import compact_edits
from starledger.sources.scratch import materialize


def upsert_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each feed batch into silver, compact the edits into monthly partitions, and return the table."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    warehouse.store(tables.SILVER, dataset.silver(keys_first=True))
    merge.upsert_feed(warehouse, dataset.table("review_feed"), ADMISSION)
    compact_edits(warehouse, tables.SILVER)
    return warehouse.read(tables.SILVER)


def silver_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver reviews that the feed inserts or updates."""
    dataset = Dataset(spark, folder)
    return silver.compute_silver_changes(
        dataset.silver(), dataset.silver(source="review_feed")
    )


def refresh_product_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entire feed and return the refreshed monthly product summary."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    base_df = base_reviews(
        warehouse.store(tables.SILVER, dataset.silver(keys_first=True)),
        dataset.labels(),
    )
    warehouse.store(tables.PRODUCT_MONTHLY, product_monthly(base_df))
    feed = ADMISSION.check(dataset.table("review_feed"))
    merge.upsert_silver(
        warehouse, feed, "feed", downstream=refresh.refresh_product_monthly
    )
    return warehouse.read(tables.PRODUCT_MONTHLY)


def refresh_curated_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entire feed, refresh the base table and all four summaries, and return control totals."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    warehouse.store(tables.SILVER, dataset.silver(keys_first=True))
    curated_zone.store_base(warehouse, dataset.table("raw_products"))
    curated_zone.store_summaries(warehouse)
    feed = ADMISSION.check(dataset.table("review_feed"))
    merge.upsert_silver(
        warehouse, feed, "feed", downstream=refresh.refresh_curated_zone
    )
    return curated_zone.control_totals(warehouse, (tables.BASE, *tables.SUMMARIES))


def refresh_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the product JSON lines as a newer crawl and report the outcome for each parent product."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    warehouse.store(tables.PRODUCT_LABELS, dataset.labels())
    warehouse.store(tables.BASE, dataset.base(keys_first=True))
    return relabel.refresh_metadata(
        warehouse, read_metadata(spark, dataset.line_files("product_lines"))
    )


def overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Run static and dynamic partition overwrites on separate copies of silver; return control totals."""
    dataset = Dataset(spark, folder)
    existing_df = materialize(dataset.silver(), "silver")
    incoming_df = materialize(dataset.silver(source="review_feed"), "delivery")

    def run_overwrite(mode: WriteMode) -> DataFrame:
        warehouse = create_scratch_warehouse(spark)
        warehouse.write(tables.SILVER, existing_df)
        return compute_control_totals(warehouse.store(tables.SILVER, incoming_df, mode))

    modes = ("static", "dynamic")
    totals = run_concurrently(spark, *(partial(run_overwrite, mode) for mode in modes))
    return union_with_source_label("overwrite_mode", dict(zip(modes, totals)))


def recover_partitions(
    spark: SparkSession, folder: str, registered_until: int = 2022
) -> DataFrame:
    """Register silver's early years, write the rest directly to storage, and recover those partitions."""
    silver_df = materialize(Dataset(spark, folder).silver(), "silver")
    warehouse = create_scratch_warehouse(spark)
    in_initial_load = F.col("year") <= registered_until
    warehouse.store(tables.SILVER, silver_df.filter(in_initial_load))
    # The table is external, so dropping and re-registering it preserves its data files.
    warehouse.register(tables.SILVER)
    warehouse.write(tables.SILVER, silver_df.filter(~in_initial_load), "append")
    added_partitions = catalog.recover_partitions(spark, warehouse.name(tables.SILVER))
    return (
        warehouse.read(tables.SILVER)
        .groupBy(*MONTH)
        .agg(F.count("*").alias("row_count"))
        .withColumn("newly_added", build_partition_filter(MONTH, added_partitions))
    )


def replay_quarantine(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Reprocess quarantined rows as of a later date; count released, silver and still-quarantined rows."""
    warehouse = create_scratch_warehouse(spark)
    processed_zone.store_reviews(
        warehouse, Dataset(spark, folder).table("raw_reviews"), ADMISSION
    )
    counts_df = replay.replay_quarantine(warehouse, as_of)
    for table, count_col in (
        (tables.SILVER, "silver_rows"),
        (tables.QUARANTINE, "quarantined_rows"),
    ):
        indicator_df = warehouse.read(table).select(*MONTH, F.lit(1).alias(count_col))
        counts_df = counts_df.unionByName(indicator_df, allowMissingColumns=True)
    return counts_df.groupBy(*MONTH).agg(
        *(total(name).alias(name) for name in counts_df.drop(*MONTH).columns)
    )


def compact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's valid rows batch by batch, compact the table, and count rows and files."""
    feed = Dataset(spark, folder).table("review_feed")
    warehouse = create_scratch_warehouse(spark)
    table = tables.INGESTED_REVIEWS
    warehouse.create_if_missing(table)
    valid_df = ADMISSION.valid(feed)
    for (batch_no,) in sorted(collect_partitions(feed, ["batch_no"])):
        warehouse.write(table, valid_df.filter(F.col("batch_no") == batch_no), "append")
    file_counts = compaction.compact(warehouse, table)
    return compute_control_totals(warehouse.read_files(table)).join(
        file_counts, list(MONTH)
    )
