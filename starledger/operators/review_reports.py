"""Reports on review trends and on the most helpful and most recent reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import month_index
from starledger.operators.ranking import top_n_rows, top_per_group
from starledger.schemas import MONTH, REVIEW_KEY


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Report monthly counts with prior-month and prior-year counts and a trailing 12-month rating.

    The windows operate on one row per month. They use range frames over calendar months, so
    months without reviews still count toward the offsets.
    """
    monthly_totals = reviews.groupBy(*MONTH).agg(
        F.count("*").alias("total_reviews"), F.sum("rating").alias("rating_sum")
    )

    def sum_over_months(column: str, start_offset: int, end_offset: int) -> Column:
        window = Window.orderBy(month_index()).rangeBetween(start_offset, end_offset)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    trailing_rating = sum_over_months("rating_sum", -11, 0) / sum_over_months(
        "total_reviews", -11, 0
    )
    return monthly_totals.select(
        *MONTH,
        "total_reviews",
        sum_over_months("total_reviews", -1, -1).alias("previous_month_reviews"),
        sum_over_months("total_reviews", -12, -12).alias("year_ago_reviews"),
        trailing_rating.alias("trailing_avg_rating"),
        sum_over_months("total_reviews", Window.unboundedPreceding, 0).alias(
            "cumulative_reviews"
        ),
    )


def parent_rating_history(reviews: DataFrame) -> DataFrame:
    """Return monthly and cumulative review counts and average ratings for each parent."""
    monthly_totals = (
        reviews.filter(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin", *MONTH)
        .agg(F.count("*").alias("month_reviews"), F.sum("rating").alias("rating_sum"))
    )
    cumulative_window = Window.partitionBy("parent_asin").orderBy(*MONTH)
    cumulative_reviews = F.sum("month_reviews").over(cumulative_window)
    return monthly_totals.select(
        "parent_asin",
        *MONTH,
        "month_reviews",
        (F.col("rating_sum") / F.col("month_reviews")).alias("month_avg_rating"),
        cumulative_reviews.alias("cumulative_reviews"),
        (F.sum("rating_sum").over(cumulative_window) / cumulative_reviews).alias(
            "cumulative_avg_rating"
        ),
    )


def most_helpful_reviews(base: DataFrame, n: int = 3) -> DataFrame:
    """Return each parent's top ``n`` reviews by helpful votes, with their share of its votes.

    Vote totals are aggregated separately from the ranking. Summing in the same window would
    shuffle all of a popular product's reviews to a single task.
    """
    voted_reviews = base.filter(
        F.col("parent_asin").isNotNull() & (F.col("helpful_vote") > 0)
    )
    order_by = [F.desc("helpful_vote"), F.desc("review_time"), *REVIEW_KEY]
    vote_totals = voted_reviews.groupBy("parent_asin").agg(
        F.sum("helpful_vote").alias("parent_votes")
    )
    return (
        top_per_group(voted_reviews, ["parent_asin"], order_by, n)
        .join(vote_totals, "parent_asin")
        .select(
            "parent_asin",
            "place",
            "parent_title",
            *REVIEW_KEY,
            "review_time",
            "rating",
            "helpful_vote",
            (F.col("helpful_vote") / F.col("parent_votes")).alias("vote_share"),
            "text_processed",
        )
    )


def preview_latest_reviews(
    base: DataFrame, n: int = 20, excerpt_length: int = 80
) -> DataFrame:
    """Return the latest ``n`` reviews with text excerpts, for spot-checking a load."""
    return top_n_rows(base, [F.desc("review_time"), *REVIEW_KEY], n, "row_no").select(
        "row_no",
        *REVIEW_KEY,
        "parent_asin",
        "parent_title",
        "review_time",
        "rating",
        F.substring("text_processed", 1, excerpt_length).alias("excerpt"),
    )
