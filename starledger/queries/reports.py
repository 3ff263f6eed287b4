"""Queries on categories, products, users and trends."""

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import (
    category_reports,
    debiasing,
    estimates,
    families,
    review_reports,
    summaries,
    user_reports,
)
from starledger.queries.dataset import Dataset
from starledger.schemas import MONTH


def category_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main categories with more than 50 products, largest first."""
    return category_reports.category_product_counts(
        Dataset(spark, folder).table("raw_products")
    )


def category_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category paths shared by multiple catalog rows."""
    return category_reports.category_path_counts(
        Dataset(spark, folder).table("raw_products")
    )


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up review totals by main category, leaf category and year, including a grand total."""
    return category_reports.category_rollup(Dataset(spark, folder).base())


def top_parents_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated parents per leaf category, among those with enough reviews."""
    parent_summary_df = Dataset(spark, folder).labelled_after(summaries.parent_summary)
    return category_reports.top_parents_by_category(parent_summary_df)


def verified_rating_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ratings of verified and unverified purchases per main category and year."""
    return category_reports.verified_rating_split(Dataset(spark, folder).base())


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year trends, with a trailing average rating."""
    return review_reports.monthly_trend(
        Dataset(spark, folder).silver([*MONTH, "rating"])
    )


def parent_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly history of each parent's review count and rating."""
    reviews_df = Dataset(spark, folder).silver(["parent_asin", *MONTH, "rating"])
    return review_reports.parent_rating_history(reviews_df)


def most_helpful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most helpful reviews for each parent."""
    return Dataset(spark, folder).labelled_after(review_reports.most_helpful_reviews)


def preview_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest reviews in the base layer."""
    return Dataset(spark, folder).labelled_after(review_reports.preview_latest_reviews)


def reviewer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reviewer retention by yearly cohort."""
    return user_reports.reviewer_cohorts(
        Dataset(spark, folder).silver(["user_id", "year"])
    )


def reviewer_activity_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize review volume for one-time, occasional and prolific reviewers."""
    reviews_df = Dataset(spark, folder).silver(
        ["user_id", "review_time", "rating", "helpful_vote"]
    )
    return user_reports.reviewer_activity_bands(summaries.USER_DIM.over(reviews_df))


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct user and parent counts per main category, by year and overall."""
    return estimates.approx_distinct_reviewers(Dataset(spark, folder).base())


def approx_review_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of helpful votes and review length per main category."""
    return estimates.approx_review_quantiles(
        Dataset(spark, folder).labelled_after(estimates.text_lengths)
    )


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group parents into families connected by shared variants."""
    return families.product_families(
        Dataset(spark, folder).silver(["parent_asin", "asin"])
    )


def debiased_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parent's rating adjusted for user rating bias."""
    reviews_df = Dataset(spark, folder).silver(["user_id", "parent_asin", "rating"])
    return debiasing.debiased_ratings(reviews_df)
