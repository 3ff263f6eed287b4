"""A sentiment classifier trained on star ratings, for use when no pretrained model is available."""

from hashlib import sha256
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.sentiment import (
    NEGATIVE_RATINGS,
    POSITIVE_RATINGS,
    SentimentModel,
)
from starledger.operators.terms import tokenize
from starledger.session import clone_session, compute_task_count
from starledger.sources.models import locate_model, save_model
from starledger.sources.scratch import materialized

# Training examples are several times larger in memory than on disk, so tasks are sized in rows.
EXAMPLES_PER_TASK = 200_000
_FILES_PER_TASK = 4
# Each unigram or bigram takes 12 bytes during training, so this caps them at about 240 MB per task.
GRAMS_PER_TASK = 20_000_000


class TrainedSentiment(SentimentModel):
    """Logistic regression on hashed unigrams and bigrams. Bigrams capture negations such as "not good".

    Feature hashing keeps the model size independent of the corpus size. Unless the training data
    contains both classes, no model is fitted and every text gets a probability of 0.5.
    """

    def __init__(self, spark: SparkSession, regression: LogisticRegressionModel | None):
        self._spark = spark
        self._regression = regression

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        features: int = 2**16,
        iterations: int = 15,
        reg_param: float = 0.001,
    ) -> Self:
        """Train on all reviews with a clearly positive or negative rating."""
        polar_df = reviews.filter(
            F.col("rating").isin(*NEGATIVE_RATINGS, *POSITIVE_RATINGS)
        )
        label = F.col("rating").isin(*POSITIVE_RATINGS).cast("double").alias("label")
        estimator = LogisticRegression(
            maxIter=iterations, regParam=reg_param, standardization=False
        )
        spark = reviews.sparkSession
        train_df = _with_features(polar_df, features).select(
            label, "features", F.size("grams").alias("gram_count")
        )
        # Unset any caller-defined cap on scan partitions, which would make task size grow with the training set.
        fit_session = clone_session(spark)
        fit_session.conf.unset("spark.sql.files.maxPartitionNum")
        with materialized(
            train_df,
            "examples",
            EXAMPLES_PER_TASK // _FILES_PER_TASK,
            read_by=fit_session,
        ) as examples:
            class_counts = (
                examples.groupBy("label")
                .agg(F.count("*"), F.sum("gram_count"))
                .collect()
            )
            num_tasks = max(
                compute_task_count(
                    spark,
                    sum(row_count for _, row_count, _ in class_counts),
                    EXAMPLES_PER_TASK,
                ),
                compute_task_count(
                    spark,
                    sum(ngram_count for _, _, ngram_count in class_counts),
                    GRAMS_PER_TASK // 2,
                ),
                int(spark.conf.get("spark.sql.files.minPartitionNum", "1")),
            )
            fit_session.conf.set("spark.sql.files.minPartitionNum", str(num_tasks))
            return cls(
                spark,
                (
                    estimator.fit(_repartition_if_oversized(examples))
                    if len(class_counts) == 2
                    else None
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        model_dir, _ = locate_model(spark, path)
        return cls(
            spark, LogisticRegressionModel.load(model_dir) if model_dir else None
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``."""
        save_model(self._spark, path, self._regression)

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``positive_probability``."""
        if not self._regression:
            return reviews.withColumn("positive_probability", F.lit(0.5))
        scored_df = self._regression.transform(
            _with_features(reviews, self._regression.numFeatures)
        )
        probability = vector_to_array(F.col("probability"))[1]
        return scored_df.select(
            *reviews.columns, probability.alias("positive_probability")
        )

    def fingerprint(self) -> str:
        """Return a SHA-256 hash of the fitted intercept and coefficients."""
        weights = self._regression and (
            self._regression.intercept,
            self._regression.coefficients.toArray().tolist(),
        )
        return sha256(repr(weights).encode()).hexdigest()


def _repartition_if_oversized(examples: DataFrame) -> DataFrame:
    """Repartition the examples if long texts push any partition over ``GRAMS_PER_TASK`` n-grams."""
    partition_sizes = examples.groupBy(F.spark_partition_id()).agg(
        F.sum("gram_count").alias("grams")
    )
    max_ngrams, total_ngrams = partition_sizes.agg(
        F.max("grams"), F.sum("grams")
    ).first()
    if max_ngrams <= GRAMS_PER_TASK:
        return examples
    return examples.repartition(
        compute_task_count(examples.sparkSession, total_ngrams, GRAMS_PER_TASK // 2)
    )


def _with_features(reviews: DataFrame, size: int) -> DataFrame:
    bigrams_df = NGram(n=2, inputCol="tokens", outputCol="pairs").transform(
        tokenize(reviews)
    )
    hashing_tf = HashingTF(
        numFeatures=size, binary=True, inputCol="grams", outputCol="features"
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("grams", F.concat("tokens", "pairs"))
    )
