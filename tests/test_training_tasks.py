from unittest.mock import patch

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from starledger.operators import trained_sentiment
from tests.support import explain_plan, settings, texts


def test_training_partition_count_scales_with_example_count(spark, monkeypatch):
    monkeypatch.setattr(trained_sentiment, "EXAMPLES_PER_TASK", 20, raising=False)
    num_examples = 60 * spark.sparkContext.defaultParallelism
    partition_sizes = []
    rating = F.when(F.col("text_processed") == "good", 5.0).otherwise(1.0)
    reviews_df = texts(spark, *["good", "bad"] * (num_examples // 2)).withColumn(
        "rating", rating
    )

    def fake_fit(_, train_df):
        partition_sizes.extend(
            size
            for _, size in train_df.groupBy(F.spark_partition_id()).count().collect()
        )

    with patch.object(LogisticRegression, "fit", fake_fit):
        trained_sentiment.TrainedSentiment.fit(reviews_df)
    assert sum(partition_sizes) == num_examples
    assert max(partition_sizes) <= 25


def test_training_partitions_respect_ngram_limit_regardless_of_file_partition_config(
    spark, monkeypatch
):
    monkeypatch.setattr(trained_sentiment, "GRAMS_PER_TASK", 2_000, raising=False)
    text = " ".join(f"word{i}" for i in range(100))
    partition_sizes = []
    rating = F.when(F.col("user_id") < "user00030", 5.0).otherwise(1.0)
    reviews_df = texts(spark, *[text] * 60).withColumn("rating", rating).coalesce(1)

    def fake_fit(_, train_df):
        partition_sizes.extend(
            size
            for _, size in train_df.groupBy(F.spark_partition_id()).count().collect()
        )

    with patch.object(LogisticRegression, "fit", fake_fit), settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ):
        trained_sentiment.TrainedSentiment.fit(reviews_df)
    assert sum(partition_sizes) == 60
    assert max(partition_sizes) * (100 + 99) <= 2_000


def test_training_partition_count_scales_with_text_length_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(trained_sentiment, "GRAMS_PER_TASK", 1_000)
    text = " ".join(["word"] * 100)
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    captured = {}
    rating = F.when(F.col("id") % 2 == 0, 5.0).otherwise(1.0)
    reviews_df = spark.range(
        2 * num_partitions, numPartitions=num_partitions
    ).withColumns({"text_processed": F.lit(text), "rating": rating})

    def fake_fit(_, train_df):
        captured["plan"] = explain_plan(train_df)
        captured["sizes"] = [
            size
            for _, size in train_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    with patch.object(LogisticRegression, "fit", fake_fit):
        trained_sentiment.TrainedSentiment.fit(reviews_df)
    assert sum(captured["sizes"]) == 2 * num_partitions
    assert max(captured["sizes"]) * (100 + 99) <= 1_000
    assert "Exchange" not in captured["plan"]


@pytest.mark.parametrize(
    "packing", ["spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionNum"]
)
def test_training_partitions_stay_small_when_session_sets_partition_count(
    spark, monkeypatch, packing
):
    monkeypatch.setattr(trained_sentiment, "EXAMPLES_PER_TASK", 20)
    num_examples = 60 * spark.sparkContext.defaultParallelism
    captured = {}
    rating = F.when(F.col("text_processed") == "good", 5.0).otherwise(1.0)
    reviews_df = texts(spark, *["good", "bad"] * (num_examples // 2)).withColumn(
        "rating", rating
    )
    session_config = {packing: "2", "spark.sql.parquet.columnarReaderBatchSize": "100"}

    def fake_fit(_, train_df):
        captured["plan"] = explain_plan(train_df)
        captured["sizes"] = [
            size
            for _, size in train_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        captured["caller"] = {key: spark.conf.get(key) for key in session_config}
        captured["batch_size"] = train_df.sparkSession.conf.get(
            "spark.sql.parquet.columnarReaderBatchSize"
        )

    with patch.object(LogisticRegression, "fit", fake_fit), settings(
        spark, session_config
    ):
        trained_sentiment.TrainedSentiment.fit(reviews_df)
    assert sum(captured["sizes"]) == num_examples
    assert max(captured["sizes"]) <= 25
    assert "Exchange" not in captured["plan"]
    assert captured["caller"] == session_config
    assert captured["batch_size"] == "100"
