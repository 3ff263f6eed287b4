"""Queries that replay a recorded feed through a streaming job.

The feed is written to a landing folder in two parts, with a job restart in between, so each
result also shows that the job resumes without dropping or duplicating rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.summaries import compute_control_totals
from starledger.queries.dataset import ADMISSION, Dataset, create_scratch_warehouse
from starledger.schemas import MONTH
from starledger.session import preferred_setting
from starledger.sources import tables
from starledger.sources.scratch import create_scratch_folder
from starledger.streaming.category_daily import start_category_daily
from starledger.streaming.ingest import start_ingest
from starledger.streaming.micro_batches import (
    await_all,
    read_feed_stream,
    read_review_stream,
)
from starledger.streaming.monthly_stats import start_monthly_stats
from starledger.streaming.sentiment import start_sentiment
from starledger.streaming.silver import start_silver


def stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream review JSON lines into valid and rejected tables; return control totals by month and outcome."""
    warehouse = create_scratch_warehouse(spark)
    landing_path = create_scratch_folder(spark, "landing")
    for split_df in _split_in_half(
        Dataset(spark, folder).table("review_lines"), "line_id"
    ):
        split_df.select("json_line").write.mode("append").text(landing_path)
        await_all(
            [
                start_ingest(
                    warehouse, read_review_stream(spark, landing_path), ADMISSION
                )
            ]
        )
    ingested_df = warehouse.read_files(tables.INGESTED_REVIEWS).unionByName(
        warehouse.read_files(tables.INGESTED_REJECTS), allowMissingColumns=True
    )
    outcome = F.coalesce("validation_error", F.lit("valid"))
    return compute_control_totals(
        ingested_df.withColumn("outcome", outcome), [*MONTH, "outcome"]
    )


def stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into silver, keeping the latest valid review per user and variant."""
    warehouse = create_scratch_warehouse(spark)
    _replay_feed(
        Dataset(spark, folder), lambda feed: start_silver(warehouse, feed, ADMISSION)
    )
    return warehouse.read(tables.SILVER)


def stream_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Update monthly statistics from the feed, retracting earlier versions of edited reviews."""
    warehouse = create_scratch_warehouse(spark)
    _replay_feed(
        Dataset(spark, folder),
        lambda feed: start_monthly_stats(warehouse, feed, ADMISSION),
    )
    return warehouse.read(tables.FEED_MONTHLY_STATS)


def stream_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the feed's submissions, ratings and late arrivals by day and main category."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    warehouse.store(tables.PRODUCT_LABELS, dataset.labels())
    _replay_feed(dataset, lambda feed: start_category_daily(warehouse, feed, ADMISSION))
    return warehouse.read(tables.FEED_CATEGORY_DAILY)


def stream_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score the sentiment of each valid feed row as it arrives."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    model = dataset.sentiment_model()
    _replay_feed(
        dataset, lambda feed: start_sentiment(warehouse, feed, ADMISSION, model)
    )
    return warehouse.read(tables.FEED_SENTIMENT).drop("batch_id")


def _replay_feed(
    dataset: Dataset, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    landing_path = create_scratch_folder(dataset.spark, "landing")
    # Each shuffle partition opens a state store, and a short replay needs no more than one per core.
    num_cores = str(dataset.spark.sparkContext.defaultParallelism)
    with preferred_setting(dataset.spark, "spark.sql.shuffle.partitions", num_cores):
        for split_df in _split_in_half(dataset.table("review_feed"), "batch_no"):
            split_df.write.mode("append").parquet(landing_path)
            await_all([start_query(read_feed_stream(dataset.spark, landing_path))])


def _split_in_half(df: DataFrame, order_col: str) -> tuple[DataFrame, DataFrame]:
    is_first_half = F.col(order_col) <= df.agg(F.avg(order_col)).first()[0]
    return df.filter(is_first_half), df.filter(~is_first_half)
