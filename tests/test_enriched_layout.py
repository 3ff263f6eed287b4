from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starledger.operators.terms import Lexicon
from starledger.operators.topics import TopicSettings, repartition_evenly
from starledger.operators.trained_sentiment import TrainedSentiment
from starledger.plans.enrichment import Enrichment, store_enriched_reviews
from starledger.sources import tables
from tests.support import assert_same_rows, base, explain_plan, review

MONTHS = 12


def one_busy_month(spark):
    months = [*range(1, MONTHS + 1)] * 20 + [
        6
    ] * 300 * spark.sparkContext.defaultParallelism
    return base(
        spark,
        *(
            review(user_id=str(i), at=f"2023-{month:02}-05")
            for i, month in enumerate(months)
        ),
    )


def test_repartitions_skewed_month_evenly(spark):
    reviews_df = one_busy_month(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    sizes = [
        size
        for _, size in repartition_evenly(reviews_df, 1, True)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == num_partitions
    assert max(sizes) <= 1.25 * reviews_df.count() / num_partitions


def test_enriched_write_limits_file_count_without_extra_shuffle(spark, warehouse):
    reviews_df = warehouse.store(tables.BASE, one_busy_month(spark))
    config = Enrichment(
        Lexicon.english(spark),
        TrainedSentiment(spark, None),
        topics=TopicSettings(2, 1),
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        stored_df = store_enriched_reviews(warehouse, config)
    (writer,) = (
        call.args[0]
        for call in write_spy.call_args_list
        if call.args[1] == warehouse.path(tables.ENRICHED)
    )
    assert ") Exchange\n" not in explain_plan(writer._df)
    assert len(stored_df.inputFiles()) < MONTHS + spark.sparkContext.defaultParallelism
    assert_same_rows(
        *(df.select("user_id", "year", "month") for df in (stored_df, reviews_df))
    )
