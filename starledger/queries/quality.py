"""Queries on input data quality and table partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.operators import audits, quality, summaries
from starledger.operators.unions import union_with_source_label
from starledger.queries.dataset import ADMISSION, Dataset
from starledger.sources import tables


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw reviews by outcome (dropped, quarantined, superseded or kept) and reason."""
    return quality.cleaning_funnel(
        Dataset(spark, folder).table("raw_reviews"), ADMISSION
    )


def validation_rule_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly failure rate of each validation rule."""
    clean_df = ADMISSION.clean(Dataset(spark, folder).table("raw_reviews"))
    return quality.validation_rule_rates(clean_df, ADMISSION.as_of)


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw review and product column for missing, blank, padded and long values."""
    dataset = Dataset(spark, folder)
    table_names = ("raw_reviews", "raw_products")
    profile_dfs = {
        name: quality.raw_field_profile(dataset.table(name)) for name in table_names
    }
    return union_with_source_label("table_name", profile_dfs)


def json_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types found in the review and product lines to detect schema drift."""
    dataset = Dataset(spark, folder)
    drift_dfs = {
        "reviews": quality.json_field_drift(
            dataset.table("review_lines"), schemas.REVIEW, "json_line"
        ),
        "products": quality.json_field_drift(
            dataset.table("product_lines"), schemas.PRODUCT, "json_line"
        ),
    }
    return union_with_source_label("dataset", drift_dfs)


def review_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edit history of reviews that were submitted more than once."""
    return quality.review_edit_history(
        ADMISSION.valid(Dataset(spark, folder).table("raw_reviews"))
    )


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report reviewed parents missing from the catalog, products without reviews, and conflicting rows."""
    dataset = Dataset(spark, folder)
    return quality.metadata_coverage(
        dataset.silver(["parent_asin"]), dataset.table("raw_products")
    )


def partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure row count skew across the partitions of the curated tables."""
    reviews_df = (
        Dataset(spark, folder).base().select(*schemas.MONTH, "parent_asin", "asin")
    )
    variant_months_df = reviews_df.distinct()
    variants_df = summaries.add_prefix_partition_key(
        variant_months_df.drop(*schemas.MONTH).distinct()
    )
    return audits.partition_balance(
        {
            tables.BASE.name: (
                reviews_df,
                F.format_string("%04d-%02d", *schemas.MONTH),
            ),
            tables.PRODUCT_MONTHLY.name: (
                variant_months_df,
                F.format_string("%04d", "year"),
            ),
            tables.PRODUCT_SUMMARY.name: (
                variants_df,
                F.col("first_letter_parent_asin"),
            ),
        }
    )
