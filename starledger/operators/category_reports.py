"""Category-level reports on the product catalog and its reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions import measures
from starledger.operators.ranking import top_per_group

DRILL_DOWN_COLUMNS = ("main_category", "parent_category", "year")


def category_product_counts(products: DataFrame, threshold: int = 50) -> DataFrame:
    """Return raw catalog main categories with more than ``threshold`` distinct products, largest first."""
    return (
        products.groupBy("main_category")
        .agg(F.count_distinct("parent_asin").alias("product_count"))
        .filter(F.col("product_count") > threshold)
        .orderBy(F.desc("product_count"), "main_category")
    )


def category_path_counts(products: DataFrame, threshold: int = 1) -> DataFrame:
    """Return category paths with more than ``threshold`` raw catalog rows, most common first per category."""
    return (
        products.groupBy(
            "main_category", F.array_join("categories", " > ").alias("cat_path")
        )
        .agg(F.count("*").alias("path_count"))
        .filter(F.col("path_count") > threshold)
        .orderBy("main_category", F.desc("path_count"), "cat_path")
    )


def category_rollup(base: DataFrame) -> DataFrame:
    """Compute totals and exact distinct user and parent counts at each drill-down level.

    A single rollup with two distinct counts would expand every review into twelve rows. Instead,
    each count is rolled up from its own reduced input, and the two small results are combined.
    """
    # Each rolled-up column sets one bit of the grouping ID.
    depth = (len(DRILL_DOWN_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth")
    parent_rollup = (
        base.groupBy(*DRILL_DOWN_COLUMNS, "parent_asin")
        .agg(*measures.review_totals(), F.sum("rating").alias("rating_sum"))
        .rollup(*DRILL_DOWN_COLUMNS)
        .agg(
            depth,
            *measures.merge_review_totals(),
            F.count_distinct("parent_asin").alias("parents")
        )
    )
    user_rollup = base.rollup(*DRILL_DOWN_COLUMNS).agg(
        depth, F.count_distinct("user_id").alias("reviewers")
    )
    return (
        parent_rollup.unionByName(user_rollup, allowMissingColumns=True)
        .groupBy("depth", *DRILL_DOWN_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*schemas.TOTALS, "reviewers", "parents")
            )
        )
    )


def top_parents_by_category(
    parent_summary: DataFrame, n: int = 10, min_reviews: int = 20
) -> DataFrame:
    """Return the ``n`` top-rated parents per leaf category, among those with at least ``min_reviews``."""
    category_columns = ["main_category", "parent_category"]
    eligible_parents = parent_summary.filter(
        F.col("parent_asin").isNotNull() & (F.col("total_reviews") >= min_reviews)
    )
    sort_order = [F.desc("avg_rating"), F.desc("total_reviews"), "parent_asin"]
    return top_per_group(eligible_parents, category_columns, sort_order, n).select(
        *category_columns,
        "place",
        "parent_asin",
        "parent_title",
        "avg_rating",
        "total_reviews"
    )


def verified_rating_split(base: DataFrame) -> DataFrame:
    """Compare verified and unverified purchases per main category and year; null counts as unverified."""
    is_verified = F.col("verified_purchase").eqNullSafe(True)
    return base.groupBy("main_category", "year").agg(
        F.count_if(is_verified).alias("verified_reviews"),
        F.count_if(~is_verified).alias("unverified_reviews"),
        F.avg(F.when(is_verified, F.col("rating"))).alias("verified_avg_rating"),
        F.avg(F.when(~is_verified, F.col("rating"))).alias("unverified_avg_rating"),
        (F.count_if(is_verified) / F.count("*")).alias("verified_share"),
    )
