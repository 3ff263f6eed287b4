"""Sentiment analysis queries over all reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import sentiment, text_reports
from starledger.operators.neural_sentiment import NeuralSentiment
from starledger.operators.sentiment import score_sentiment
from starledger.operators.terms import extract_review_terms
from starledger.operators.trained_sentiment import TrainedSentiment
from starledger.operators.unions import union_with_source_label
from starledger.queries.dataset import Dataset
from starledger.schemas import TEXT_COLUMN
from starledger.sources.scratch import materialize, create_scratch_folder


def embed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an embedding for each review with the pretrained encoder."""
    dataset = Dataset(spark, folder)
    return sentiment.embed_text(dataset.texts(), dataset.encoder()).drop(TEXT_COLUMN)


def label_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Label each review as positive, negative or neutral with the pretrained classifier."""
    dataset = Dataset(spark, folder)
    return score_sentiment(dataset.texts(), dataset.sentiment_model()).drop(TEXT_COLUMN)


def neural_sentiment(spark: SparkSession, folder: str, model_folder: str) -> DataFrame:
    """Label each review with the ONNX encoder and classifier in ``model_folder``."""
    model = NeuralSentiment(spark, model_folder)
    return score_sentiment(Dataset(spark, folder).texts(), model).drop(TEXT_COLUMN)


def train_sentiment(
    spark: SparkSession, folder: str, first_scored_year: int = 2023
) -> DataFrame:
    """Train a model on the ratings of older reviews, save it, and use it to score newer reviews."""
    reviews = materialize(Dataset(spark, folder).texts("rating", "year"), "texts")
    is_holdout = F.col("year") >= first_scored_year
    model_path = create_scratch_folder(spark, "sentiment-model")
    TrainedSentiment.fit(reviews.filter(~is_holdout)).save(model_path)
    return score_sentiment(
        reviews.filter(is_holdout), TrainedSentiment.load(spark, model_path)
    ).drop(TEXT_COLUMN, "year")


def compare_sentiment_models(
    spark: SparkSession, folder: str, first_scored_year: int = 2023
) -> DataFrame:
    """Evaluate the pretrained model and one trained on older ratings against newer, held-out ratings."""
    dataset = Dataset(spark, folder)
    is_holdout = F.col("year") >= first_scored_year
    reviews = materialize(dataset.texts("rating", "year"), "texts")
    models = {
        "pretrained": dataset.sentiment_model(),
        "trained": TrainedSentiment.fit(reviews.filter(~is_holdout)),
    }
    accuracy_by_model = {
        name: text_reports.sentiment_accuracy(
            score_sentiment(reviews.filter(is_holdout), model)
        )
        for name, model in models.items()
    }
    return union_with_source_label("model", accuracy_by_model)


def sentiment_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sentiment labels with star ratings."""
    dataset = Dataset(spark, folder)
    return text_reports.sentiment_by_rating(
        score_sentiment(dataset.texts("rating"), dataset.sentiment_model())
    )


def parent_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize text sentiment and sentiment-rating mismatches per parent product."""
    dataset = Dataset(spark, folder)
    model = dataset.sentiment_model()
    return dataset.labelled_after(
        lambda reviews: text_reports.parent_sentiment(score_sentiment(reviews, model))
    )


def sentiment_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent terms per main category and sentiment."""
    dataset = Dataset(spark, folder)
    scored_df = score_sentiment(dataset.base(), dataset.sentiment_model())
    return text_reports.sentiment_top_terms(
        extract_review_terms(scored_df, dataset.lexicon())
    )
