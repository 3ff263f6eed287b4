"""Full load of the processed zone: the silver table, its quarantine table and its views."""

from pyspark.sql import DataFrame

from starledger.operators.silver import get_latest_versions
from starledger.operators.summaries import PRODUCT_DIM, USER_DIM, View
from starledger.operators.validation import Admission, split_valid
from starledger.session import run_concurrently
from starledger.sources import catalog, tables
from starledger.sources.json_lines import read_reviews
from starledger.sources.rewrite import finish_interrupted_rewrite
from starledger.sources.scratch import materialized
from starledger.sources.warehouse import Warehouse


def load_processed_zone(
    warehouse: Warehouse, reviews_path: str, admission: Admission
) -> None:
    """Overwrite the processed zone with the reviews from a folder of JSON Lines files.

    Parsing is expensive and both tables need the result, so it is materialized once as Parquet.
    """
    with materialized(
        read_reviews(warehouse.spark, reviews_path), "parsed-reviews"
    ) as raw_df:
        store_reviews(warehouse, raw_df, admission)
    register_views(warehouse)


def store_reviews(
    warehouse: Warehouse, raw_df: DataFrame, admission: Admission
) -> None:
    """Validate parsed raw reviews and overwrite the silver and quarantine tables."""
    finish_interrupted_rewrite(warehouse)
    warehouse.create_zones(("processed",))
    valid_df, rejected_df = split_valid(admission.check(raw_df))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            tables.SILVER, get_latest_versions(valid_df, keys_first=True)
        ),
        lambda: warehouse.store(tables.QUARANTINE, rejected_df),
        lambda: admission.log_dropped(raw_df),
    )
    # These quarantined rows came from deliveries that are not part of the rebuilt silver table.
    warehouse.retire(tables.DELIVERY_QUARANTINE)


def register_views(warehouse: Warehouse) -> None:
    """Create or replace the product and user views."""
    for view in (PRODUCT_DIM, USER_DIM):
        view_sql = view.sql(warehouse.name(tables.SILVER))
        catalog.register_view(warehouse.spark, get_view_name(warehouse, view), view_sql)


def get_view_name(warehouse: Warehouse, view: View) -> str:
    """Return the view's qualified name in the catalog."""
    return f"{warehouse.database(tables.SILVER.zone)}.{view.name}"
