"""Term frequencies, vocabulary fitting and count vectorization of reviews."""

from collections.abc import Sequence
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.term_counts import batch_frequencies
from starledger.operators.ranking import top_n_rows

VOCABULARY_SIZE = 10_000
MIN_REVIEWS_PER_TERM = 5


def compute_term_frequencies(reviews: DataFrame) -> DataFrame:
    """Compute each term's total frequency (``term_count``) and document frequency (``review_count``).

    Counts are pre-aggregated within each task, so no review identifiers are shuffled.
    """
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("term_count", "review_count")
    )
    return batch_frequencies(reviews.select("terms")).groupBy("term").agg(*sums)


def fit_vocabulary(
    reviews: DataFrame,
    max_terms: int = VOCABULARY_SIZE,
    min_reviews: int = MIN_REVIEWS_PER_TERM,
) -> DataFrame:
    """Return the most frequent terms found in at least ``min_reviews`` reviews, with a zero-based ``term_index``.

    Ties are broken by term. In MLlib's CountVectorizer, tie order depends on the partitioning, so
    its indices are nondeterministic across runs.
    """
    candidates = compute_term_frequencies(reviews).filter(
        F.col("review_count") >= min_reviews
    )
    ranked_df = top_n_rows(
        candidates, [F.desc("term_count"), "term"], max_terms, "term_index"
    )
    return ranked_df.withColumn("term_index", F.col("term_index") - 1)


class Vocabulary:
    """A fixed list of terms, used to convert each review's ``terms`` to a count vector."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        # MLlib rejects an empty vocabulary, so use a space as a placeholder that never matches a token.
        self._vectorizer = CountVectorizerModel.from_vocabulary(
            self.terms or [" "], "terms", "features"
        )

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        max_terms: int = VOCABULARY_SIZE,
        min_reviews: int = MIN_REVIEWS_PER_TERM,
    ) -> Self:
        """Build a vocabulary of at most ``max_terms`` terms using :func:`fit_vocabulary`."""
        vocabulary_df = fit_vocabulary(reviews, max_terms, min_reviews).select(
            "term_index", "term"
        )
        return cls([term for _, term in sorted(vocabulary_df.collect())])

    def count_vectorize(self, reviews: DataFrame) -> DataFrame:
        """Add each review's term counts, as an MLlib vector and as plain arrays.

        The vector is ``features``; the arrays are ``term_indices`` (ascending) and ``term_counts``.
        """
        vector = F.unwrap_udt("features")
        array_cols = {
            "term_indices": vector["indices"],
            "term_counts": vector["values"].cast("array<int>"),
        }
        return self._vectorizer.transform(reviews).withColumns(array_cols)


def find_frequent_terms(reviews: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find stop word candidates: terms that account for at least ``min_share`` of all term occurrences.

    With partial aggregation, exact counting shuffles little more data than an approximate sketch
    would, so ``estimated_count`` is an exact count.
    """
    counts = reviews.select(F.explode("terms").alias("term")).groupBy("term").count()
    return counts.select(
        "term",
        F.col("count").alias("estimated_count"),
        counts.agg(F.sum("count")).scalar().alias("total_terms"),
    ).filter(F.col("estimated_count") >= min_share * F.col("total_terms"))
