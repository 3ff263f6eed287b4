from starledger.operators.sentiment import WordEncoder
from starledger.session import create_local_df
from tests.support import explain_plan, texts, collect_values


def test_encoder_matches_normalized_tokens_without_regex(spark):
    words_df = create_local_df(
        spark,
        [("wasnt", [1.0, 0.0]), ("ok", [0.0, 2.0])],
        "word string, embedding array<float>",
    )
    reviews_df = texts(
        spark, "Wasn't\tOK, (ok)!", "o k \U0001f600", "?!", None
    ).repartition(2)
    summed_df = WordEncoder(words_df, 2).add_sums(reviews_df)
    assert collect_values(summed_df, "known_tokens") == [3, 1, 0, 0]
    assert collect_values(summed_df, "vector_sum") == [
        [1.0, 4.0],
        [0.0, 2.0],
        [0.0, 0.0],
        [0.0, 0.0],
    ]
    assert "regexp_replace" not in explain_plan(summed_df)
