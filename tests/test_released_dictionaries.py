from unittest.mock import patch

from pyspark import Broadcast

from starledger.operators import sentiment, terms
from starledger.session import create_local_df
from tests.support import collect_rows, texts


def test_released_broadcasts_are_not_reused(spark):
    lexicon = terms.Lexicon.english(spark)
    encoder = sentiment.WordEncoder(
        create_local_df(
            spark, [("good", [1.0])], "word string, embedding array<float>"
        ),
        1,
    )
    with (
        patch.object(
            terms, "replace_words", wraps=terms.replace_words
        ) as replace_words_spy,
        patch.object(
            sentiment, "sum_word_vectors", wraps=sentiment.sum_word_vectors
        ) as sum_vectors_spy,
        patch.object(
            Broadcast, "unpersist", autospec=True, side_effect=Broadcast.unpersist
        ) as unpersist_spy,
    ):
        for _ in range(2):
            encoded_df = encoder.add_sums(
                terms.extract_review_terms(texts(spark, "a good book"), lexicon)
            )
            assert collect_rows(encoded_df, "terms", "known_tokens") == [
                (["good", "book"], 1)
            ]
            released_broadcasts = {
                call.args[0] for call in unpersist_spy.call_args_list
            }
            assert not released_broadcasts & {
                replace_words_spy.call_args.args[1],
                sum_vectors_spy.call_args.args[1],
            }
            lexicon.release()
            encoder.release()
    assert unpersist_spy.call_count == 4
