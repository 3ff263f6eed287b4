"""Reconciliation checks and partition layout audits for stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.measures import share_of_total, total, weighted_mean
from starledger.operators.products import UNKNOWN_LABELS
from starledger.operators.unions import union_with_source_label
from starledger.schemas import MONTH

NO_PARTITION_VALUE = "[none]"


def control_totals(df: DataFrame) -> DataFrame:
    """Return one row of control totals for a review or summary table, for reconciling the two."""
    if "total_reviews" not in df.columns:
        df = df.withColumns(
            {
                "total_reviews": F.lit(1),
                "avg_rating": F.col("rating").cast("double"),
                "total_helpful_votes": F.col("helpful_vote"),
            }
        )
    untitled_count = F.lit(None).cast("bigint")
    if "parent_title" in df.columns:
        untitled_count = F.count_if(
            F.col("parent_title") == UNKNOWN_LABELS["parent_title"]
        )
    return df.agg(
        F.count("*").alias("row_count"),
        total("total_reviews").alias("total_reviews"),
        total("total_helpful_votes").alias("total_helpful_votes"),
        weighted_mean("avg_rating", "total_reviews").alias("avg_rating"),
        untitled_count.alias("untitled_rows"),
    )


def reconcile_parents(base: DataFrame, parent_summary: DataFrame) -> DataFrame:
    """Check that the summary has one row per parent in base, plus one if any review has a null parent."""
    parents = base.select("parent_asin").distinct()
    source_counts = _aggregate_source_counts(
        parents, F.count("parent_asin"), F.count_if(F.col("parent_asin").isNull())
    )
    return _compare_counts("parents", source_counts, parent_summary)


def reconcile_months(base: DataFrame, monthly_stats: DataFrame) -> DataFrame:
    """Check that the monthly statistics have one row per month in base."""
    months = base.select(*MONTH).distinct()
    return _compare_counts(
        "months",
        _aggregate_source_counts(months, F.count("*"), F.lit(0)),
        monthly_stats,
    )


def reconcile_rows(silver: DataFrame, base: DataFrame) -> DataFrame:
    """Compare row counts to detect reviews dropped or duplicated by the product label join."""
    return _compare_counts(
        "rows", _aggregate_source_counts(silver, F.count("*"), F.lit(0)), base
    )


def _aggregate_source_counts(
    source: DataFrame, count_expr: Column, null_groups_expr: Column
) -> DataFrame:
    return source.agg(
        count_expr.alias("source_count"), null_groups_expr.alias("null_groups")
    )


def _compare_counts(
    check_name: str, source_counts: DataFrame, target: DataFrame
) -> DataFrame:
    target_count = target.agg(F.count("*").alias("target_count"))
    combined_counts = source_counts.unionByName(
        target_count, allowMissingColumns=True
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("source_count", "target_count", "null_groups")
        )
    )
    passed = F.col("source_count") + F.col("null_groups") == F.col("target_count")
    return combined_counts.select(
        F.lit(check_name).alias("check_name"), "*", passed.alias("passed")
    )


def count_by_partition(
    reviews: DataFrame, month: int, year: int | None = None
) -> DataFrame:
    """Count the reviews in a calendar month, for one year or all years. Other partitions are pruned."""
    filtered = reviews.filter(F.col("month") == month)
    if year is not None:
        filtered = filtered.filter(F.col("year") == year)
    return filtered.agg(F.count("*").alias("review_count"))


def count_by_key(reviews: DataFrame, asin: str) -> DataFrame:
    """Count the reviews of a variant. The filter is pushed down to the Parquet scan."""
    return reviews.filter(F.col("asin") == asin).agg(
        F.lit(asin).alias("asin"), F.count("*").alias("review_count")
    )


def partition_balance(tables: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Return each partition's row count, share of its table and skew ratio to the mean partition size.

    ``tables`` maps each table name to its DataFrame and a string expression for the partition value.
    """
    partition_sizes = {
        name: df.groupBy(
            F.coalesce(partition_expr, F.lit(NO_PARTITION_VALUE)).alias(
                "partition_value"
            )
        ).agg(F.count("*").alias("row_count"))
        for name, (df, partition_expr) in tables.items()
    }
    mean_rows = F.avg("row_count").over(Window.partitionBy("table_name"))
    return union_with_source_label("table_name", partition_sizes).withColumns(
        {
            "share": share_of_total("row_count", "table_name"),
            "skew_ratio": F.col("row_count") / mean_rows,
        }
    )
