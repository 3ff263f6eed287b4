"""Aggregate expressions shared by summaries and reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

STARS = (1, 2, 3, 4, 5)
SENTIMENTS = ("positive", "negative", "neutral")


def review_totals() -> list[Column]:
    """Return aggregates for review count, average rating, helpful votes and verified purchases."""
    return [
        F.count("*").alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.count_if("verified_purchase").alias("total_verified_reviews"),
    ]


def merge_review_totals() -> list[Column]:
    """Roll up partial :func:`review_totals` aggregates. The input must also include ``rating_sum``."""
    return [
        F.sum("total_reviews").alias("total_reviews"),
        (F.sum("rating_sum") / F.sum("total_reviews")).alias("avg_rating"),
        F.sum("total_helpful_votes").alias("total_helpful_votes"),
        F.sum("total_verified_reviews").alias("total_verified_reviews"),
    ]


def review_time_range() -> list[Column]:
    """Return aggregates for the earliest and latest review timestamps."""
    return [
        F.min("review_time").alias("first_review_time"),
        F.max("review_time").alias("last_review_time"),
    ]


def star_counts() -> list[Column]:
    """Count reviews for each star rating from 1 to 5. Fractional ratings are excluded."""
    return [F.count_if(F.col("rating") == stars) for stars in STARS]


def build_rating_distribution(counts: list[Column]) -> Column:
    """Build the ``rating_distribution`` map from five counts. Keys 1.0 to 5.0 are always present."""
    keys = F.array(*(F.lit(stars).cast("float") for stars in STARS))
    return F.map_from_arrays(keys, F.array(*counts)).alias("rating_distribution")


def unpack_rating_distribution() -> list[Column]:
    """Extract the five counts from the ``rating_distribution`` column."""
    return [F.col("rating_distribution")[F.lit(stars).cast("float")] for stars in STARS]


def sentiment_counts() -> list[Column]:
    """Count reviews for each sentiment label."""
    return [
        F.count_if(F.col("sentiment_label") == label).alias(f"{label}_reviews")
        for label in SENTIMENTS
    ]


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Average group means, weighted by group size. Return null for empty input."""
    return F.try_divide(F.sum(F.col(value_col) * F.col(weight_col)), F.sum(weight_col))


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Divide a count by its total over ``partition_cols``. Intended for small, already aggregated reports."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))
