import re
from unittest.mock import patch

from starledger.operators import topics
from starledger.operators.terms import Lexicon
from starledger.operators.vocabulary import compute_term_frequencies
from starledger.queries import dataset
from starledger.session import create_local_df
from tests.support import (
    explain_plan,
    review,
    reviews,
    collect_rows,
    settings,
    collect_values,
)

DOCUMENTS = [["sea", "salt", "sea"], ["odd"], [], None, ["salt", None, None], ["sea"]]
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}


def corpus(spark, documents):
    rows = [(str(i), "VARIANT001", terms) for i, terms in enumerate(documents)]
    return create_local_df(
        spark, rows, "user_id string, asin string, terms array<string>"
    ).coalesce(1)


def test_term_frequencies_are_computed_without_explode(spark):
    frequencies_df = compute_term_frequencies(corpus(spark, DOCUMENTS))
    with settings(spark, SMALL_BATCH_CONFIG):
        assert set(collect_rows(frequencies_df)) == {
            ("sea", 3, 2),
            ("salt", 2, 2),
            ("odd", 1, 1),
            (None, 2, 1),
        }
    assert "Generate" not in explain_plan(frequencies_df)


def test_batch_inference_counts_known_terms_without_features_column(spark):
    model = topics.fit_topics(
        corpus(spark, [["sea", "salt"]] * 6),
        topics.TopicSettings(topics=2, iterations=1),
    )
    distribution_df = model.distribution(corpus(spark, DOCUMENTS))
    assert "features" not in explain_plan(distribution_df)
    with settings(spark, SMALL_BATCH_CONFIG):
        assert collect_values(distribution_df, "known_terms") == [3, 0, 0, 0, 1, 1]
        assert collect_values(
            distribution_df.filter("dominant_topic = -1"), "user_id"
        ) == ["1", "2", "3"]


def test_stored_terms_plan_has_single_shuffle(spark, tmp_path):
    reviews(spark, review(), review(user_id="bob")).write.parquet(
        str(tmp_path / "raw_reviews.parquet")
    )
    data = dataset.Dataset(spark, str(tmp_path))
    with (
        patch.object(data, "lexicon", return_value=Lexicon.english(spark)),
        patch.object(
            dataset, "materialize", wraps=dataset.materialize
        ) as materialize_spy,
    ):
        assert collect_values(data.stored_terms(), "terms") == [["fine", "book"]] * 2
    assert (
        len(
            re.findall(
                r"\) Exchange\n", explain_plan(materialize_spy.call_args.args[0])
            )
        )
        == 1
    )
