import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from starledger.operators import sentiment
from starledger.operators.text_reports import sentiment_accuracy
from starledger.operators.trained_sentiment import TrainedSentiment
from starledger.queries.sentiment import compare_sentiment_models, train_sentiment
from starledger.session import create_local_df
from tests.support import collect_rows, run_reference_sql, texts, collect_values

WEIGHTS_SCHEMA = "sentiment string, bias double, weights array<double>"
CLASS_COEFFICIENTS = [("positive", 0.1, [2.0, 0.0]), ("negative", 0.0, [-1.0, 0.0])]


def small_encoder(spark):
    embeddings = [
        ("good", [3.0, 0.0]),
        ("bad", [-3.0, 0.0]),
        ("book", [0.0, 2.0]),
        ("", [9.0, 9.0]),
    ]
    return sentiment.WordEncoder(
        create_local_df(spark, embeddings, "word string, embedding array<float>"), 2
    )


@pytest.mark.usefixtures("each_lookup_method")
def test_embeddings_are_unit_or_zero_vectors(spark):
    reviews_df = texts(
        spark, "Book, good book!", "good bad", "\tunknown ", "filler " * 10_000 + "bad"
    )
    embedded_df = sentiment.embed_text(reviews_df, small_encoder(spark))
    assert collect_values(embedded_df, "known_tokens") == [3, 2, 0, 1]
    assert collect_values(embedded_df, "embedding") == [
        [0.6, 0.8],
        [0.0, 0.0],
        [0.0, 0.0],
        [-1.0, 0.0],
    ]


def test_probabilities_are_softmax_of_logits(spark):
    model = sentiment.LinearSentiment(
        small_encoder(spark), create_local_df(spark, CLASS_COEFFICIENTS, WEIGHTS_SCHEMA)
    )
    expected = [
        math.exp(pos) / (math.exp(pos) + math.exp(neg))
        for pos, neg in ((2.1, -1), (0.1, 0))
    ]
    scored_df = model.score(texts(spark, "good", "unknown"))
    assert collect_values(scored_df, "positive_probability") == pytest.approx(expected)


@pytest.mark.parametrize(
    "classes",
    [CLASS_COEFFICIENTS[:1], [CLASS_COEFFICIENTS[0], ("negative", 0.0, [1.0])]],
)
def test_classifier_rejects_missing_class_or_dimension_mismatch(spark, classes):
    with pytest.raises(ValueError, match="needs"):
        sentiment.LinearSentiment(
            small_encoder(spark), create_local_df(spark, classes, WEIGHTS_SCHEMA)
        )


def test_low_confidence_prediction_is_neutral_with_zero_score(spark):
    scored_df = create_local_df(
        spark, zip([0.25, 0.4, 0.45, 0.55, 0.6]), "positive_probability double"
    )
    assert collect_rows(sentiment.label_sentiment(scored_df)) == [
        (0.25, "negative", 0.75),
        (0.4, "negative", 0.6),
        (0.45, "neutral", 0.0),
        (0.55, "neutral", 0.0),
        (0.6, "positive", 0.6),
    ]


def test_trained_model_handles_negation_after_save_and_load(spark, tmp_path):
    examples = [
        ("good", 5.0),
        ("not bad", 4.0),
        ("bad", 1.0),
        ("not good", 2.0),
    ] * 20 + [("good", 3.0)] * 99
    train_df = create_local_df(spark, examples, "text_processed string, rating float")
    (tmp_path / "notes.txt").write_text("not the model's")
    TrainedSentiment.fit(train_df.limit(0)).save(str(tmp_path))
    TrainedSentiment.fit(train_df).save(str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    test_df = texts(spark, "it is good", "it is not good", "not bad at all")
    labelled_df = sentiment.score_sentiment(
        test_df, TrainedSentiment.load(spark, str(tmp_path))
    )
    assert collect_values(labelled_df, "sentiment_label") == [
        "positive",
        "negative",
        "positive",
    ]


def test_single_class_training_predicts_uniform_probability(spark, tmp_path):
    reviews_df = texts(spark, "good")
    TrainedSentiment.fit(reviews_df.withColumn("rating", F.lit(5.0))).save(
        str(tmp_path)
    )
    scored_df = TrainedSentiment.load(spark, str(tmp_path)).score(reviews_df)
    assert collect_values(scored_df, "positive_probability") == [0.5]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_trained_model_meets_auc_threshold_on_holdout_set(spark, data_root, scale):
    data_dir = str(data_root / scale)
    predictions = collect_rows(
        train_sentiment(spark, data_dir), "positive_probability", "rating"
    )
    years = run_reference_sql(data_dir, "silver_reviews")["year"].to_pylist()
    assert len(predictions) == sum(year >= 2023 for year in years)
    pos_scores = [
        probability for probability, rating in predictions if rating in (4, 5)
    ]
    neg_scores = [
        probability for probability, rating in predictions if rating in (1, 2)
    ]
    u_statistic = (
        sum(
            bisect_left(neg_scores, p) + bisect_right(neg_scores, p) for p in pos_scores
        )
        / 2
    )
    assert u_statistic / (len(pos_scores) * len(neg_scores)) >= 0.8


def test_accuracy_excludes_ambiguous_ratings_and_neutral_labels(spark):
    rows = [
        (5.0, 1.0),
        (4.0, 0.5),
        (1.0, 0.0),
        (2.0, 0.0),
        (2.0, 1.0),
        (3.0, 1.0),
        (4.5, 0.0),
    ]
    scored_df = create_local_df(
        spark, rows, "rating float, positive_probability double"
    )
    metrics = collect_rows(sentiment_accuracy(sentiment.label_sentiment(scored_df)))
    assert metrics == [pytest.approx((5, 4 / 5, 3 / 4, 1 / 2, 2 / 3, 1.25 / 5))]


def test_both_models_beat_baseline_brier_score_on_holdout_set(spark, folder):
    pretrained, trained = (
        compare_sentiment_models(spark, folder).orderBy("model").collect()
    )
    assert pretrained.review_count == trained.review_count > 1_000
    assert trained.brier_score < pretrained.brier_score < 0.25


@pytest.mark.usefixtures("each_lookup_method")
def test_sentiment_is_scored_per_row_with_duplicate_or_null_keys(spark):
    rows = [
        ("ann", "A", "bad"),
        ("ann", "A", "good"),
        (None, None, "good good"),
        ("bob", "A", None),
    ]
    reviews_df = create_local_df(
        spark, rows, "user_id string, asin string, text_processed string"
    )
    model = sentiment.LinearSentiment(
        small_encoder(spark), create_local_df(spark, CLASS_COEFFICIENTS, WEIGHTS_SCHEMA)
    )
    labels = collect_values(
        sentiment.score_sentiment(reviews_df, model),
        "sentiment_label",
        order_by="text_processed",
    )
    assert labels == ["neutral", "negative", "positive", "positive"]
