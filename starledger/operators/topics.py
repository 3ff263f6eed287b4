"""Topic modelling of reviews using latent Dirichlet allocation (LDA) with online variational inference."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.arrays import argmax, evaluate_once
from starledger.functions.term_counts import batch_vectors
from starledger.functions.topic_mixture import topic_mixture
from starledger.operators.vocabulary import (
    MIN_REVIEWS_PER_TERM,
    VOCABULARY_SIZE,
    Vocabulary,
)
from starledger.schemas import REVIEW_KEY
from starledger.session import create_local_df, compute_task_count
from starledger.sources.models import locate_model, save_model
from starledger.sources.scratch import cache_stage

NO_TOPIC = -1
NO_KEYWORDS = "N/A"
KEYWORDS_PER_TOPIC = 7
# Inference cost scales with row count, so tasks are sized in rows rather than bytes.
REVIEWS_PER_TASK = 500_000
_MIN_TRAINING_TASKS = 8
# MLlib uses this seed to infer topic mixtures, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for fitting a topic model.

    Each iteration trains on an independently sampled mini-batch that includes each review with
    probability ``subsampling_rate``. With the defaults, about two thirds of the reviews appear in
    at least one mini-batch. The rate does not depend on the corpus size.
    """

    topics: int = 15
    iterations: int = 20
    seed: int = 42
    vocabulary_size: int = VOCABULARY_SIZE
    min_reviews_per_term: int = MIN_REVIEWS_PER_TERM
    subsampling_rate: float = 0.05


DEFAULT_SETTINGS = TopicSettings()


class TopicModel:
    """A fitted LDA model and its vocabulary. If the vocabulary is empty, there are no topics.

    The model holds one weight per topic and term, so its size does not depend on the corpus.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, lda: LocalLDAModel | None
    ):
        self._spark = spark
        self.vocabulary = vocabulary
        self._lda = lda

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        model_dir, metadata = locate_model(spark, path)
        return cls(
            spark,
            Vocabulary(metadata["terms"]),
            LocalLDAModel.load(model_dir) if model_dir else None,
        )

    def save(self, path: str) -> None:
        """Save the vocabulary and the LDA model."""
        save_model(self._spark, path, self._lda, terms=self.vocabulary.terms)

    @cached_property
    def _probabilities(self) -> np.ndarray:
        """Probability matrix with one row per term and one column per topic; each column sums to 1."""
        if not self._lda:
            return np.empty((0, 0))
        counts = self._lda.topicsMatrix().toArray()
        return counts / counts.sum(axis=0)

    def term_weights(self) -> DataFrame:
        """Return each ``term`` with its ``weights``: its probability in every topic, in topic order."""
        rows = zip(self.vocabulary.terms, self._probabilities.tolist())
        return create_local_df(self._spark, rows, "term string, weights array<double>")

    def keywords(self, n: int = KEYWORDS_PER_TOPIC) -> DataFrame:
        """Return each ``topic`` with its top ``n`` terms, comma-separated, and their weights."""
        rows = []
        for topic, weights in enumerate(self._probabilities.T):
            top_indices = np.argsort(-weights, kind="stable")[:n]
            top_terms = ", ".join(self.vocabulary.terms[index] for index in top_indices)
            rows.append((topic, top_terms, weights[top_indices].tolist()))
        schema = "topic int, topic_keywords string, keyword_weights array<double>"
        return create_local_df(self._spark, rows, schema)

    def distribution(self, reviews: DataFrame) -> DataFrame:
        """Add ``known_terms``, ``topic_mixture`` and ``dominant_topic`` to reviews with ``terms``.

        Reviews with no in-vocabulary terms get a null mixture and ``NO_TOPIC`` as their topic.
        """
        inferred = F.struct(
            F.lit(0).alias("known_terms"),
            F.lit(None).cast("array<double>").alias("topic_mixture"),
        )
        if self._lda:
            topics_matrix = self._lda.topicsMatrix().toArray()
            prior = self._lda.estimatedDocConcentration().toArray()
            initial_weights = _generate_initial_weights(self._spark, len(prior))
            inferred = topic_mixture(
                F.col("terms"),
                self.vocabulary.terms,
                topics_matrix,
                prior,
                initial_weights,
            )
        mixtures = reviews.withColumn("inferred", evaluate_once(inferred)).select(
            *reviews.columns, "inferred.*"
        )
        return mixtures.withColumn(
            "dominant_topic", dominant_topic(F.col("topic_mixture"))
        )

    def assign(self, reviews: DataFrame) -> DataFrame:
        """Add ``known_terms``, ``dominant_topic`` and that topic's ``topic_keywords``."""
        return attach_keywords(
            self.distribution(reviews).drop("topic_mixture"), self.keywords()
        )


def _generate_initial_weights(spark: SparkSession, num_topics: int) -> np.ndarray:
    """Sample initial weights near 1 exactly as MLlib does, so that inferred mixtures match MLlib's."""
    jvm = spark._jvm
    seed = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed[0], seed[1] = divmod(_INFERENCE_SEED, 2**32)
    distributions = jvm.breeze.stats.distributions
    generator = distributions.RandBasis(
        jvm.org.apache.commons.math3.random.MersenneTwister(seed)
    )
    gamma = distributions.Gamma(100.0, 0.01, generator)
    return np.array([gamma.draw() for _ in range(num_topics)])


def dominant_topic(mixture: Column) -> Column:
    """Return the highest-weighted topic (lowest index on ties), or ``NO_TOPIC`` for a null mixture."""
    return F.coalesce(argmax(mixture), F.lit(NO_TOPIC))


def attach_keywords(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the keywords of each review's ``dominant_topic``. ``keywords`` must have one row per topic."""
    keyword_lookup = keywords.select(
        F.col("topic").alias("dominant_topic"), "topic_keywords"
    )
    joined_df = reviews.join(F.broadcast(keyword_lookup), "dominant_topic", "left")
    return joined_df.select(*reviews.columns, "topic_keywords").fillna(
        {"topic_keywords": NO_KEYWORDS}
    )


def repartition_evenly(
    reviews: DataFrame, estimated_rows: int, by_month: bool = False
) -> DataFrame:
    """Repartition reviews evenly to avoid skew, since one month of a best seller can fill a whole file.

    With ``by_month``, rows are counted per month and split into equal-sized ranges in month order.
    The result can be written to monthly partitions without another shuffle.
    """
    spark = reviews.sparkSession
    num_tasks = compute_task_count(spark, estimated_rows, REVIEWS_PER_TASK)
    if not by_month:
        return reviews.repartition(num_tasks, *REVIEW_KEY)
    month = F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(0))
    month_ranges, total = [], 0
    for month_no, count in sorted(reviews.groupBy(month).count().collect()):
        month_ranges.append((month_no, total, count))
        total += count
    months = create_local_df(
        spark, month_ranges, "month_no int, month_start bigint, month_size bigint"
    )
    offset = F.col("month_start") + F.pmod(F.xxhash64(*REVIEW_KEY), F.col("month_size"))
    joined_df = reviews.join(F.broadcast(months), month == F.col("month_no"), "left")
    return joined_df.repartitionById(
        num_tasks, (offset * num_tasks / max(total, 1)).cast("int")
    ).select(reviews.columns)


def fit_topics(
    reviews: DataFrame, settings: TopicSettings = DEFAULT_SETTINGS
) -> TopicModel:
    """Fit a vocabulary and a topic model. ``terms`` is read more than once, so materialize the input first."""
    vocabulary = Vocabulary.fit(
        reviews, settings.vocabulary_size, settings.min_reviews_per_term
    )
    return fit_topics_with_vocabulary(reviews, vocabulary, settings)


def fit_topics_with_vocabulary(
    reviews: DataFrame, vocabulary: Vocabulary, settings: TopicSettings
) -> TopicModel:
    """Fit a topic model using an existing vocabulary."""
    with training_vectors(reviews, vocabulary) as vectors:
        return fit_topics_from_vectors(vectors, vocabulary, settings)


@contextmanager
def training_vectors(reviews: DataFrame, vocabulary: Vocabulary) -> Iterator[DataFrame]:
    """Yield cached term count vectors, computed and shuffled once for all fits in the ``with`` block."""
    # Mini-batches are sampled by row position. Deterministic partitioning and ordering make the fit
    # reproducible on any cluster and let a lost partition be recomputed exactly.
    num_tasks = max(_MIN_TRAINING_TASKS, math.ceil(reviews.count() / REVIEWS_PER_TASK))
    df = reviews.select(F.xxhash64(*REVIEW_KEY, "terms").alias("position"), "terms")
    vectors = (
        batch_vectors(df, vocabulary.terms)
        .repartition(num_tasks, "position")
        .sortWithinPartitions("position")
    )
    # Persist to disk only, because each fit caches its own copy in memory.
    with cache_stage(vectors, "training vectors", StorageLevel.DISK_ONLY) as cached_df:
        yield cached_df.select("features")


def fit_topics_from_vectors(
    vectors: DataFrame, vocabulary: Vocabulary, settings: TopicSettings
) -> TopicModel:
    """Fit a topic model on the :func:`training_vectors` built from ``vocabulary``."""
    spark = vectors.sparkSession
    if not vocabulary.terms:
        return TopicModel(spark, vocabulary, None)
    lda = LDA(
        k=settings.topics,
        maxIter=settings.iterations,
        seed=settings.seed,
        optimizer="online",
        subsamplingRate=settings.subsampling_rate,
        # The default of 1024 suits thousands of iterations. After twenty, the random
        # initialization would still account for more than half of every topic.
        learningOffset=1.0,
    )
    return TopicModel(spark, vocabulary, lda.fit(vectors))


def topic_keywords(model: TopicModel, reviews: DataFrame) -> DataFrame:
    """Return each topic's keywords and ``review_count``, the number of reviews in which it is dominant."""
    counts = (
        model.distribution(reviews)
        .groupBy(F.col("dominant_topic").alias("topic"))
        .agg(F.count("*").alias("review_count"))
    )
    return model.keywords().join(counts, "topic", "left").fillna({"review_count": 0})
