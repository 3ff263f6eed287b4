"""Queries that size, select and enrich the review sample for text analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import sampling, text_reports
from starledger.operators.sampling import SampleRule
from starledger.operators.topics import TopicSettings
from starledger.plans import curated_zone, merge, refresh
from starledger.plans.enrichment import (
    enrich,
    refresh_enrichment,
    store_enriched_reviews,
)
from starledger.queries.curated import base_reviews
from starledger.queries.dataset import ADMISSION, Dataset, create_scratch_warehouse
from starledger.schemas import MONTH, REVIEW_KEY
from starledger.session import run_concurrently
from starledger.sources import tables
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Warehouse

_OUTPUT_COLUMNS = [
    *(*REVIEW_KEY, "parent_asin", *MONTH, "rating"),
    *("sentiment_label", "sentiment_score", "dominant_topic", "topic_keywords"),
]


def sample_size_check(
    spark: SparkSession, folder: str, start_year: int = 2023, end_year: int = 2023
) -> DataFrame:
    """Compare the stored base table's row count for a year range with the target sample size."""
    return sampling.sample_size_check(base_reviews(spark, folder), start_year, end_year)


def sample_size_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample size for each start year and minimum review count per parent product."""
    reviews = Dataset(spark, folder).silver(["parent_asin", "year", "rating"])
    return sampling.sample_size_options(reviews)


def eligible_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parent products eligible for sampling, with their candidate review counts."""
    candidates = sampling.filter_sample_candidates(
        Dataset(spark, folder).silver(["parent_asin", "year", "rating"])
    )
    return sampling.eligible_parents(candidates, sampling.DEFAULT_RULE.min_reviews)


def purposeful_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Select recent, clearly positive or negative reviews of parent products with enough reviews."""
    candidates = materialize(
        sampling.filter_sample_candidates(Dataset(spark, folder).base()), "candidates"
    )
    return sampling.purposive_sample(candidates)


def fraction_sample(
    spark: SparkSession,
    folder: str,
    year: int = 2023,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible random sample of one year's base reviews."""
    reviews = sampling.filter_years(Dataset(spark, folder).base(), [year])
    return sampling.fraction_sample(reviews, fraction, seed)


def enriched_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the sample with sentiment and topics, and store it."""
    dataset = Dataset(spark, folder)
    return store_enriched_reviews(
        _create_warehouse_with_base(dataset), dataset.enrichment()
    )


def monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched sample's review counts per month and sentiment."""
    dataset = Dataset(spark, folder)
    warehouse = _create_warehouse_with_base(dataset)
    enrich(warehouse, dataset.enrichment())
    return warehouse.read(tables.MONTHLY_SENTIMENT)


def topic_sentiment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the enriched sample's review volume and sentiment by topic and month."""
    return text_reports.topic_sentiment_monthly(enriched_reviews(spark, folder))


def rerun_enrichment(
    spark: SparkSession,
    folder: str,
    sample: SampleRule = SampleRule(
        years=(2019, 2020, 2021, 2022), ratings=None, min_reviews=10
    ),
    topics: TopicSettings = TopicSettings(
        topics=10, iterations=30, vocabulary_size=5_000, min_reviews_per_term=3
    ),
    threshold: float = 0.7,
) -> DataFrame:
    """Enrich a warehouse, rerun with different settings, and return the replacement sample."""
    dataset = Dataset(spark, folder)
    warehouse = _create_warehouse_with_base(dataset)
    enrichment = dataset.enrichment()
    enrich(warehouse, enrichment)
    enrich(
        warehouse,
        replace(enrichment, sample=sample, topics=topics, threshold=threshold),
    )
    return _with_summary_count(
        warehouse.read(tables.ENRICHED).select(_OUTPUT_COLUMNS), warehouse
    )


def refresh_enriched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into an enriched warehouse and return the refreshed sample with change types."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    enrichment = dataset.enrichment()
    warehouse.store(tables.SILVER, dataset.silver(keys_first=True))
    curated_zone.store_base(warehouse, dataset.table("raw_products"))
    run_concurrently(
        spark,
        lambda: curated_zone.store_summaries(warehouse),
        lambda: enrich(warehouse, enrichment),
    )
    base_row = F.struct(*tables.BASE.schema)
    old_topic = F.col("dominant_topic").alias("old_topic")
    enriched_df = warehouse.read(tables.ENRICHED)
    previous_df = materialize(
        enriched_df.select(*REVIEW_KEY, base_row.alias("old"), old_topic),
        "earlier-sample",
    )

    merge.upsert_silver(
        warehouse,
        ADMISSION.check(dataset.table("review_feed")),
        "feed",
        refresh.refresh_curated_zone,
    )
    refresh_enrichment(warehouse, enrichment)

    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("old") == base_row, "unchanged")
        .otherwise("update")
    )
    joined_df = warehouse.read(tables.ENRICHED).join(
        previous_df, list(REVIEW_KEY), "left"
    )
    return _with_summary_count(
        joined_df.select(
            *_OUTPUT_COLUMNS, change_type.alias("change_type"), "old_topic"
        ),
        warehouse,
    )


def _create_warehouse_with_base(dataset: Dataset) -> Warehouse:
    warehouse = create_scratch_warehouse(dataset.spark)
    warehouse.store(tables.BASE, dataset.base(keys_first=True))
    return warehouse


def _with_summary_count(reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the monthly sentiment count, broadcasting the summary as it has at most three rows per month."""
    counts_df = F.broadcast(warehouse.read(tables.MONTHLY_SENTIMENT))
    joined_df = reviews.join(counts_df, [*MONTH, "sentiment_label"], "left")
    return joined_df.select(
        *reviews.columns, F.col("review_count").alias("summary_count")
    )
