"""Apply a newer product catalog crawl to the stored tables that contain product labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions.key_filter import split_by_keys
from starledger.operators.joins import fits_broadcast
from starledger.operators.products import merge_labels, prepare_metadata, relabel
from starledger.schemas import MONTH
from starledger.sources import tables
from starledger.sources.parquet import build_partition_filter, collect_partitions
from starledger.sources.rewrite import rewriting
from starledger.sources.scratch import materialize
from starledger.sources.warehouse import Warehouse


def refresh_metadata(warehouse: Warehouse, crawl_df: DataFrame) -> DataFrame:
    """Upsert the crawled product labels and rewrite the affected month partitions of the base table.

    Lifetime summaries are also updated if they exist. The enriched sample is a snapshot and is
    not updated. Returns every parent with its labels, the ``action`` taken and its
    ``reviews_relabelled`` count. No table is rewritten if the crawl contains no changes.
    """
    with rewriting(warehouse) as rewrite:
        merged_df = merge_labels(
            rewrite.read(tables.PRODUCT_LABELS), prepare_metadata(crawl_df)
        )
        labels_df = materialize(merged_df, "labels")
        if not labels_df.filter(F.col("action") != "unchanged").isEmpty():
            rewrite.replace_table(tables.PRODUCT_LABELS, labels_df)

        base_df = rewrite.read(tables.BASE)
        changed_labels_df = labels_df.filter("relabels").select(*schemas.PRODUCT_LABELS)
        monthly_counts_df = base_df.groupBy("parent_asin", *MONTH).count()
        affected_df = materialize(
            monthly_counts_df.join(changed_labels_df, "parent_asin", "left_semi"),
            "relabelled",
        )
        if months := collect_partitions(affected_df, MONTH):
            relabelled_df = _relabel_monthly_partitions(
                base_df.filter(build_partition_filter(MONTH, months)), changed_labels_df
            )
            rewrite.replace_partitions(tables.BASE, months, relabelled_df)
            for table in filter(
                warehouse.has, (tables.PARENT_SUMMARY, tables.PRODUCT_SUMMARY)
            ):
                rewrite.replace_table(
                    table, relabel(rewrite.read(table), changed_labels_df)
                )

    counts_df = affected_df.groupBy("parent_asin").agg(
        F.sum("count").alias("reviews_relabelled")
    )
    return (
        labels_df.drop("relabels")
        .join(counts_df, "parent_asin", "left")
        .fillna({"reviews_relabelled": 0})
    )


def _relabel_monthly_partitions(
    reviews_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Relabel stored reviews, keeping them clustered by month without shuffling unaffected parents."""
    if fits_broadcast(labels_df):
        return relabel(reviews_df, labels_df, fits=True)
    candidates_df, unaffected_df = split_by_keys(reviews_df, labels_df, ["parent_asin"])
    return unaffected_df.unionByName(
        relabel(candidates_df, labels_df, fits=False).hint("rebalance", *MONTH)
    )
