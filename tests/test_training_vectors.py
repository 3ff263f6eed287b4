import pytest
from pyspark.sql import functions as F

from starledger.operators.topics import training_vectors
from starledger.operators.vocabulary import Vocabulary
from starledger.session import create_local_df
from tests.support import explain_plan, settings


@pytest.mark.parametrize("terms", [["salt", "sea", "süß"], []])
def test_training_vectors_use_arrow_batches_and_match_mllib_values_and_partitioning(
    spark, terms
):
    documents = [
        ["sea", "salt", "sea"],
        ["unheard"],
        [],
        ["süß", "unheard", "süß", "salt"],
    ] * 10
    rows = [(str(i), "VARIANT001", document) for i, document in enumerate(documents)]
    reviews_df = create_local_df(
        spark, rows, "user_id string, asin string, terms array<string>"
    )
    vocabulary = Vocabulary(terms)
    mllib_df = vocabulary.count_vectorize(reviews_df).withColumn(
        "position", F.xxhash64(*reviews_df.columns)
    )
    expected_df = mllib_df.repartition(8, "position").sortWithinPartitions("position")
    with (
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}),
        training_vectors(reviews_df, vocabulary) as vectors_df,
    ):
        actual, expected = (
            df.select(F.spark_partition_id(), "features").collect()
            for df in (vectors_df, expected_df)
        )
        assert actual == expected
        assert "MapInArrow" in explain_plan(vectors_df)
