"""Sentiment scoring with pretrained word embeddings and a linear classifier."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.arrays import evaluate_once, l2_normalize, weighted_sum
from starledger.functions.text import ASCII_NON_WORD_PATTERN, normalize
from starledger.functions.word_lookup import sum_word_vectors
from starledger.operators.joins import fits_broadcast
from starledger.operators.terms import (
    BroadcastDictionary,
    aggregate_words,
    compute_fingerprint,
)
from starledger.schemas import TEXT_COLUMN

CONFIDENCE_THRESHOLD = 0.6
# Ratings that indicate unambiguous sentiment.
NEGATIVE_RATINGS = (1, 2)
POSITIVE_RATINGS = (4, 5)


class SentimentModel(Protocol):
    """Interface for models that predict the probability that a review's text is positive."""

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``positive_probability``, using only ``text_processed``."""

    def fingerprint(self) -> str:
        """Return a fingerprint that distinguishes this model from models that score differently."""

    def release(self) -> None:
        """Release the model's executor resources. The model remains usable."""


class WordEncoder:
    """Encodes text using a (``word``, ``embedding``) table with vectors of size ``dimensions``."""

    def __init__(self, words: DataFrame, dimensions: int):
        self.dimensions = dimensions
        self._words = words.select("word", "embedding")
        self._shipped = (
            BroadcastDictionary(self._words) if fits_broadcast(self._words) else None
        )

    def add_sums(self, reviews: DataFrame, scaled: bool = False) -> DataFrame:
        """Add the count of ``known_tokens`` and their ``vector_sum``, L2-normalized if ``scaled`` is set.

        Falls back to a join, with the same result, if the embeddings are too large to broadcast.
        """
        text = F.col(TEXT_COLUMN)
        if self._shipped:
            sums = sum_word_vectors(
                text,
                self._shipped.broadcast(),
                self.dimensions,
                scaled,
                ASCII_NON_WORD_PATTERN,
            )
            with_sums = reviews.withColumn("sums", evaluate_once(sums))
            return with_sums.select(*reviews.columns, "sums.*")
        known_count = F.count("embedding").cast("int")
        dim_sums = [F.sum(F.col("embedding")[dim]) for dim in range(self.dimensions)]
        sums = [
            known_count.alias("known_tokens"),
            F.when(known_count > 0, F.array(*dim_sums)).alias("vector_sum"),
        ]
        with_sums = aggregate_words(reviews, normalize(text), self._words, sums).select(
            *reviews.columns,
            F.coalesce("known_tokens", F.lit(0)).alias("known_tokens"),
            F.coalesce("vector_sum", F.array_repeat(F.lit(0.0), self.dimensions)).alias(
                "vector_sum"
            ),
        )
        return (
            with_sums.withColumn("vector_sum", l2_normalize("vector_sum"))
            if scaled
            else with_sums
        )

    def fingerprint(self) -> str:
        """Return a fingerprint of the vocabulary and its embeddings."""
        return compute_fingerprint(self._words)

    def release(self) -> None:
        """Release the broadcast embeddings from the executors. They are rebroadcast on next use."""
        if self._shipped:
            self._shipped.release()


def embed_text(reviews: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Add ``known_tokens`` and ``embedding``, the L2-normalized sum of their vectors (zeros if none)."""
    with_sums = encoder.add_sums(reviews, scaled=True)
    return with_sums.withColumn("embedding", F.col("vector_sum")).drop("vector_sum")


class LinearSentiment(SentimentModel):
    """A binary softmax classifier (``sentiment``, ``bias``, ``weights``) over an encoder's embeddings."""

    def __init__(self, encoder: WordEncoder, weights: DataFrame):
        rows = sorted(weights.select("sentiment", "bias", "weights").take(3))
        if [row.sentiment for row in rows] != ["negative", "positive"]:
            raise ValueError(
                "the classifier needs exactly the classes negative and positive"
            )
        if any(len(row.weights) != encoder.dimensions for row in rows):
            raise ValueError(
                f"each class needs {encoder.dimensions} weights, like the encoder"
            )
        negative, positive = rows
        # A two-class softmax depends only on the difference between the logits.
        self._bias = positive.bias - negative.bias
        self._weights = [
            pos - neg for pos, neg in zip(positive.weights, negative.weights)
        ]
        self._encoder = encoder

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``positive_probability``."""
        margin = self._bias + weighted_sum("embedding", self._weights)
        probability = (1 / (1 + F.exp(-margin))).alias("positive_probability")
        return embed_text(reviews, self._encoder).select(*reviews.columns, probability)

    def fingerprint(self) -> str:
        """Return a fingerprint of the encoder and the classifier's bias and weights."""
        return repr((self._encoder.fingerprint(), self._bias, self._weights))

    def release(self) -> None:
        """Release the encoder."""
        self._encoder.release()


def label_sentiment(
    scored: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add ``sentiment_label`` and its probability as ``sentiment_score``.

    If neither class probability reaches the threshold, the review is labeled neutral with score 0.
    """
    probability = F.col("positive_probability")
    is_positive = probability >= threshold
    is_negative = probability <= 1 - threshold
    label = (
        F.when(is_positive, "positive")
        .when(is_negative, "negative")
        .otherwise("neutral")
    )
    score = (
        F.when(is_positive, probability)
        .when(is_negative, 1 - probability)
        .otherwise(0.0)
    )
    return scored.withColumns({"sentiment_label": label, "sentiment_score": score})


def score_sentiment(
    reviews: DataFrame, model: SentimentModel, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add ``positive_probability``, ``sentiment_label`` and ``sentiment_score``."""
    return label_sentiment(model.score(reviews), threshold)
