"""Reviewer retention and activity reports."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.measures import share_of_total, weighted_mean

# Minimum review count for each activity band.
BAND_LOWER_BOUNDS = (1, 2, 5, 20, 100)


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute yearly retention for user cohorts, defined by the year of each user's first review.

    Reviews are pre-aggregated to one row per user and year, which bounds the size of every window partition.
    """
    activity = (
        reviews.groupBy("user_id", "year")
        .count()
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("user_id")))
        .groupBy("cohort_year", "year")
        .agg(
            F.count("*").alias("active_reviewers"),
            F.sum("count").alias("total_reviews"),
        )
    )
    # Every member is active in the cohort's first year, so the maximum equals the cohort size.
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("cohort_year"))
    return activity.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_reviewers") / cohort_size,
        }
    )


def reviewer_activity_bands(
    user_dim: DataFrame, lower_bounds: Sequence[int] = BAND_LOWER_BOUNDS
) -> DataFrame:
    """Break down review volume by activity band, from one-time to prolific reviewers."""
    return (
        user_dim.groupBy(
            _get_band_label(F.col("total_reviews_written"), lower_bounds).alias("band")
        )
        .agg(
            F.count("*").alias("reviewers"),
            F.sum("total_reviews_written").alias("total_reviews"),
            F.sum("total_helpful_votes_on_written_reviews").alias(
                "total_helpful_votes"
            ),
            weighted_mean("avg_rating_given", "total_reviews_written").alias(
                "avg_rating"
            ),
        )
        .withColumn("review_share", share_of_total("total_reviews"))
    )


def _get_band_label(review_count: Column, lower_bounds: Sequence[int]) -> Column:
    bounded_bands = [
        F.when(
            review_count < end, str(start) if end == start + 1 else f"{start}-{end - 1}"
        )
        for start, end in pairwise(lower_bounds)
    ]
    return F.coalesce(*bounded_bands, F.lit(f"{lower_bounds[-1]}+"))
