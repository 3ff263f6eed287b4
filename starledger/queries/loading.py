"""Queries that ingest raw data into the raw and processed zones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.summaries import PRODUCT_DIM, USER_DIM, View
from starledger.operators.unions import union_with_source_label
from starledger.operators.validation import split_valid
from starledger.plans import processed_zone, raw_zone
from starledger.queries.dataset import ADMISSION, Dataset, create_scratch_warehouse
from starledger.schemas import MONTH, REVIEW_KEY
from starledger.sources import catalog, json_lines, tables


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the gzipped review and product dumps into the raw zone and return all non-empty lines."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    download_paths = {
        "reviews": dataset.line_files("review_lines", "gzip"),
        "products": dataset.line_files("product_lines", "gzip"),
    }
    raw_zone.land_raw_files(warehouse, download_paths)
    landed_dfs = {
        name: spark.read.text(warehouse.raw_path(name)).toDF("json_line")
        for name in download_paths
    }
    return union_with_source_label("dataset", landed_dfs).filter(
        F.col("json_line") != ""
    )


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the review JSON lines into typed rows."""
    return json_lines.read_reviews(
        spark, Dataset(spark, folder).line_files("review_lines")
    )


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the product JSON lines into typed rows, formatting maps as sorted ``key=value`` strings."""
    products_df = json_lines.read_metadata(
        spark, Dataset(spark, folder).line_files("product_lines")
    )
    return products_df.withColumns(
        {
            "images": F.transform("images", _format_map_entries),
            "videos": F.transform("videos", _format_map_entries),
            "details": _format_map_entries(F.col("details")),
        }
    )


def _format_map_entries(mapping: Column) -> Column:
    entries = F.map_entries(mapping)
    return F.sort_array(
        F.transform(entries, lambda e: F.concat_ws("=", e["key"], e["value"]))
    )


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usable raw reviews with strings trimmed, defaults filled and date columns added."""
    return ADMISSION.clean(Dataset(spark, folder).table("raw_reviews"))


def quarantine_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid reviews and their validation errors to the quarantine table."""
    _, rejected_df = split_valid(
        ADMISSION.check(Dataset(spark, folder).table("raw_reviews"))
    )
    return create_scratch_warehouse(spark).store(tables.QUARANTINE, rejected_df)


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest valid review per user and variant to the silver table."""
    return create_scratch_warehouse(spark).store(
        tables.SILVER, Dataset(spark, folder).silver()
    )


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension view over the stored silver table."""
    return _read_silver_view(spark, folder, PRODUCT_DIM)


def user_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user dimension view over the stored silver table."""
    return _read_silver_view(spark, folder, USER_DIM)


def _read_silver_view(spark: SparkSession, folder: str, view: View) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    warehouse.store(tables.SILVER, Dataset(spark, folder).silver())
    processed_zone.register_views(warehouse)
    return catalog.scan_table(spark, processed_zone.get_view_name(warehouse, view))


def load_processed_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Load the review JSON lines and return the union of the silver and quarantine tables."""
    warehouse = create_scratch_warehouse(spark)
    reviews_path = Dataset(spark, folder).line_files("review_lines")
    processed_zone.load_processed_zone(warehouse, reviews_path, ADMISSION)
    return (
        warehouse.read(tables.SILVER)
        .withColumnsRenamed({"title_processed": "title", "text_processed": "text"})
        .unionByName(warehouse.read(tables.QUARANTINE), allowMissingColumns=True)
        .select(
            *REVIEW_KEY,
            *(
                "parent_asin",
                "rating",
                "title",
                "text",
                "verified_purchase",
                "helpful_vote",
            ),
            *("review_time", *MONTH, "validation_error"),
        )
    )
