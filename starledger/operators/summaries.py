"""Aggregations that the warehouse stores as tables or registers as views.

All of them use partial aggregation before the shuffle, so best-selling products do not cause
data skew. Null keys form their own group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions import measures
from starledger.schemas import MONTH


@dataclass(frozen=True)
class View:
    """An aggregate view over the silver layer. Measures are SQL strings because the catalog stores views as text."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    def over(self, silver: DataFrame) -> DataFrame:
        """Apply the view's aggregation to a silver DataFrame."""
        return silver.groupBy(*self.keys).agg(*map(F.expr, self.measures))

    def sql(self, table: str) -> str:
        """Return the SQL query that defines the view over a registered table."""
        return f"SELECT {', '.join(self.keys + self.measures)} FROM {table} GROUP BY {', '.join(self.keys)}"


_TIME_RANGE_MEASURES = (
    "min(review_time) AS first_review_time",
    "max(review_time) AS last_review_time",
)

PRODUCT_DIM = View(
    "product_dim",
    keys=("asin", "parent_asin"),
    measures=(
        *_TIME_RANGE_MEASURES,
        "avg(rating) AS avg_rating",
        "count(*) AS total_reviews",
        "sum(helpful_vote) AS total_helpful_votes_received",
    ),
)
USER_DIM = View(
    "user_dim",
    keys=("user_id",),
    measures=(
        *_TIME_RANGE_MEASURES,
        "count(*) AS total_reviews_written",
        "avg(rating) AS avg_rating_given",
        "sum(helpful_vote) AS total_helpful_votes_on_written_reviews",
    ),
)


def product_monthly(reviews: DataFrame) -> DataFrame:
    """Aggregate review totals by month and variant from the base or silver layer."""
    return reviews.groupBy(*MONTH, "parent_asin", "asin").agg(*measures.review_totals())


def monthly_stats(product_monthly_df: DataFrame) -> DataFrame:
    """Roll up :func:`product_monthly` to monthly totals across all products."""
    return product_monthly_df.groupBy(*MONTH).agg(
        F.sum("total_reviews").alias("total_reviews"),
        measures.weighted_mean("avg_rating", "total_reviews").alias("avg_rating"),
        F.sum("total_helpful_votes").alias("total_helpful_votes"),
    )


def rating_distribution(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the review time range, totals, ``rating_sum`` and map of star counts for each group."""
    return reviews.groupBy(*keys).agg(
        *measures.review_time_range(),
        *measures.review_totals(),
        F.sum("rating").alias("rating_sum"),
        measures.build_rating_distribution(measures.star_counts()),
    )


def product_summary(base: DataFrame) -> DataFrame:
    """Build a lifetime summary for each variant and parent.

    Labels are functionally dependent on the parent, so adding them to the grouping keys does not
    change the groups. It avoids the sort-based aggregation that aggregating strings would require.
    """
    variants = rating_distribution(
        base, ["parent_asin", "asin", "parent_title", "parent_category"]
    )
    return add_prefix_partition_key(variants).select(*schemas.PRODUCT_SUMMARY)


def parent_summary(base: DataFrame) -> DataFrame:
    """Roll up variants to a lifetime summary for each parent, including its variant count."""
    variants = rating_distribution(base, [*schemas.PRODUCT_LABELS, "asin"])
    return variants.groupBy(*schemas.PRODUCT_LABELS).agg(
        F.min("first_review_time").alias("first_review_time"),
        F.max("last_review_time").alias("last_review_time"),
        F.count("asin").alias("num_variants"),
        *measures.merge_review_totals(),
        measures.build_rating_distribution(
            [F.sum(count) for count in measures.unpack_rating_distribution()]
        ),
    )


def add_prefix_partition_key(
    df: DataFrame, column: str = "parent_asin", length: int = 1
) -> DataFrame:
    """Add the partition key ``first_letter_<column>``. Empty keys become null, as they would on write."""
    prefix = F.nullif(F.substring(column, 1, length), F.lit(""))
    return df.withColumn(f"first_letter_{column}", prefix)


def flatten_rating_distribution(summary: DataFrame) -> DataFrame:
    """Replace ``rating_distribution`` with columns ``stars_1`` to ``stars_5`` at the same position."""
    star_cols = [
        count.alias(f"stars_{stars}")
        for stars, count in zip(measures.STARS, measures.unpack_rating_distribution())
    ]
    col_index = summary.columns.index("rating_distribution")
    return summary.select(
        *summary.columns[:col_index], *star_cols, *summary.columns[col_index + 1 :]
    )


def monthly_sentiment(enriched_df: DataFrame) -> DataFrame:
    """Count reviews by month and sentiment label. Combinations with no reviews are omitted."""
    return enriched_df.groupBy(*MONTH, "sentiment_label").agg(
        F.count("*").alias("review_count")
    )


def compute_control_totals(
    reviews: DataFrame, keys: Sequence[str] = MONTH
) -> DataFrame:
    """Compute control totals per group, to reconcile a table before and after it is reorganized."""
    return reviews.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
    )
