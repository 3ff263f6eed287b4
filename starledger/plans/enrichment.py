"""Enrich a sample of the base table with sentiment and topics, and refresh it incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions.key_filter import split_by_keys, filter_by_keys
from starledger.operators.sampling import DEFAULT_RULE, SampleRule, held_sample
from starledger.operators.sentiment import (
    CONFIDENCE_THRESHOLD,
    SentimentModel,
    score_sentiment,
)
from starledger.operators.summaries import monthly_sentiment
from starledger.operators.terms import Lexicon, extract_review_terms
from starledger.operators.topics import (
    DEFAULT_SETTINGS,
    TopicModel,
    TopicSettings,
    fit_topics,
    repartition_evenly,
)
from starledger.schemas import MONTH, REVIEW_KEY
from starledger.session import run_concurrently
from starledger.sources import files, tables
from starledger.sources.models import forget_model
from starledger.sources.parquet import build_partition_filter, collect_partitions
from starledger.sources.rewrite import finish_interrupted_rewrite, rewriting
from starledger.sources.scratch import materialized
from starledger.sources.warehouse import Warehouse

_KEY = list(REVIEW_KEY)
_LAST_RUN_FILE = "enrichment.json"


@dataclass(frozen=True)
class Enrichment:
    """Text analysis models and settings. Sentiment with confidence below ``threshold`` is neutral."""

    lexicon: Lexicon
    sentiment: SentimentModel
    sample: SampleRule = DEFAULT_RULE
    topics: TopicSettings = DEFAULT_SETTINGS
    threshold: float = CONFIDENCE_THRESHOLD

    def fingerprint(self) -> str:
        """Return a fingerprint of all models and settings that affect the enriched output."""
        return repr((self.scoring_fingerprint(), self.sample, self.topics))

    def scoring_fingerprint(self) -> str:
        """Return the part of the fingerprint that affects review scoring for a fixed topic model."""
        return repr(
            (self.lexicon.fingerprint(), self.sentiment.fingerprint(), self.threshold)
        )


def topic_model_path(warehouse: Warehouse) -> str:
    """Return the storage path of the enriched table's vocabulary and topic model."""
    return warehouse.state_path("topic_model")


def enrich(warehouse: Warehouse, enrichment: Enrichment) -> None:
    """Overwrite the enriched and monthly sentiment tables, leaving all other tables unchanged."""
    store_enriched_reviews(warehouse, enrichment)
    store_monthly_sentiment(warehouse)


def store_enriched_reviews(warehouse: Warehouse, enrichment: Enrichment) -> DataFrame:
    """Overwrite the enriched table and its topic model, and return the table. Raises on an empty sample.

    The sample and its terms are materialized once and reused for the vocabulary, the topic model
    and the final write. Sentiment is scored as part of that write, which needs no shuffle because
    the sample is already partitioned by month.
    """
    finish_interrupted_rewrite(warehouse)
    with (
        held_sample(warehouse.read(tables.BASE), enrichment.sample) as (
            sample_df,
            size,
        ),
        _materialize_terms(sample_df, size, enrichment, by_month=True) as reviews,
    ):
        model = fit_topics(reviews, enrichment.topics)
        # Clear the run record so a refresh after a crash cannot mix rows and topics from different runs.
        files.write_record(warehouse.spark, warehouse.state_path(_LAST_RUN_FILE), {})
        enriched_df, scoring_fingerprint, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.store(
                tables.ENRICHED,
                _add_sentiment_and_topics(reviews, model, enrichment),
                layout="as is",
            ),
            enrichment.scoring_fingerprint,
            lambda: model.save(topic_model_path(warehouse)),
        )
    files.write_record(
        warehouse.spark,
        warehouse.state_path(_LAST_RUN_FILE),
        {"scoring": scoring_fingerprint},
    )
    return enriched_df


def store_monthly_sentiment(warehouse: Warehouse) -> DataFrame:
    """Write and return the monthly sentiment summary. Raises if the enriched table is missing or retired."""
    summary_df = monthly_sentiment(warehouse.read_files(tables.ENRICHED))
    return warehouse.store(tables.MONTHLY_SENTIMENT, summary_df)


def invalidate_enrichment(warehouse: Warehouse) -> None:
    """Invalidate both enrichment tables and the topic model when their base table is replaced."""
    forget_model(warehouse.spark, topic_model_path(warehouse))
    warehouse.retire(tables.ENRICHED)
    warehouse.retire(tables.MONTHLY_SENTIMENT)


def refresh_enrichment(warehouse: Warehouse, enrichment: Enrichment) -> None:
    """Incrementally refresh both enrichment tables from the base table, using the saved topic model.

    Only newly sampled or changed reviews are scored, and only affected month partitions are
    rewritten, so a repeated refresh is a no-op. Raises unless the last full run completed
    with the same lexicon, sentiment model and threshold.
    """
    last_run = files.read_record(warehouse.spark, warehouse.state_path(_LAST_RUN_FILE))
    if last_run.get("scoring") != enrichment.scoring_fingerprint():
        raise ValueError(
            "no complete enrichment with these models and this threshold is stored"
        )
    model = TopicModel.load(warehouse.spark, topic_model_path(warehouse))
    with (
        rewriting(warehouse) as rewrite,
        held_sample(rewrite.read(tables.BASE), enrichment.sample) as (sample_df, _),
    ):
        existing_df = rewrite.read(tables.ENRICHED)
        hashes_df = sample_df.select(*_KEY, _hash_base_columns().alias("new")).join(
            existing_df.select(*_KEY, _hash_base_columns().alias("old"), *MONTH),
            _KEY,
            "full",
        )
        with (
            materialized(
                hashes_df.filter(~F.col("new").eqNullSafe(F.col("old"))),
                "sample-changes",
            ) as changes_df,
            _materialize_terms(
                filter_by_keys(sample_df, changes_df, _KEY),
                changes_df.count(),
                enrichment,
            ) as upserts_df,
        ):
            stale_df = changes_df.filter(F.col("old").isNotNull())
            if months := collect_partitions(
                upserts_df.select(*MONTH).union(stale_df.select(*MONTH)), MONTH
            ):
                candidates_df, unaffected_df = split_by_keys(
                    existing_df.filter(build_partition_filter(MONTH, months)),
                    stale_df,
                    _KEY,
                )
                retained_df = candidates_df.join(stale_df, _KEY, "left_anti")
                scored_df = _add_sentiment_and_topics(
                    upserts_df, model, enrichment
                ).select(retained_df.columns)
                refreshed_df = retained_df.union(scored_df).hint("rebalance", *MONTH)
                rewrite.replace_partitions(
                    tables.ENRICHED, months, unaffected_df.unionByName(refreshed_df)
                )
                rewrite.replace_table(
                    tables.MONTHLY_SENTIMENT,
                    monthly_sentiment(rewrite.read(tables.ENRICHED)),
                )


def _hash_base_columns() -> Column:
    """Hash a review's base columns so that changes can be detected without shuffling text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*schemas.BASE)), 256))


@contextmanager
def _materialize_terms(
    reviews: DataFrame, size: int, enrichment: Enrichment, by_month: bool = False
) -> Iterator[DataFrame]:
    """Materialize and yield reviews that have terms. Release them and the model broadcasts on exit."""
    try:
        with materialized(
            extract_review_terms(
                repartition_evenly(reviews, size, by_month), enrichment.lexicon
            ),
            "sample",
        ) as terms_df:
            yield terms_df
    finally:
        enrichment.lexicon.release()
        enrichment.sentiment.release()


def _add_sentiment_and_topics(
    reviews: DataFrame, model: TopicModel, enrichment: Enrichment
) -> DataFrame:
    return model.assign(
        score_sentiment(reviews, enrichment.sentiment, enrichment.threshold)
    )
