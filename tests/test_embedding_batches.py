from starledger.functions.arrays import l2_normalize
from starledger.operators import sentiment
from starledger.session import create_local_df
from tests.support import explain_plan, texts, collect_values


def test_batch_normalized_embeddings_match_row_wise_l2_normalization(spark):
    vectors = [
        ("good", [0.3, 0.7, -1.1]),
        ("bad", [-0.3, -0.7, 1.1]),
        ("book", [0.01, 2.9, 0.37]),
    ]
    encoder = sentiment.WordEncoder(
        create_local_df(spark, vectors, "word string, embedding array<float>"), 3
    )
    reviews_df = texts(spark, "good book", "good bad", "bad bad book", "unknown", None)
    embedded_df = sentiment.embed_text(reviews_df, encoder)
    expected_df = encoder.add_sums(reviews_df).withColumn(
        "embedding", l2_normalize("vector_sum")
    )
    assert collect_values(embedded_df, "embedding") == collect_values(
        expected_df, "embedding"
    )
    assert "lambdafunction" not in explain_plan(embedded_df)
