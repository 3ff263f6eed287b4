"""Incrementally refresh the curated tables after a merge into silver.

Both public functions are ``downstream`` callbacks for :func:`starledger.plans.merge.upsert_silver`.
Affected groups are recomputed rather than adjusted with deltas, so rounding errors cannot
accumulate and the result matches a full rebuild. All other groups are left unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.key_filter import split_by_keys
from starledger.operators.joins import lookup_join
from starledger.operators.products import join_metadata
from starledger.operators.summaries import monthly_stats, product_monthly
from starledger.plans.curated_zone import DERIVATIONS
from starledger.plans.merge import MergeChanges
from starledger.schemas import MONTH, REVIEW_KEY
from starledger.sources import tables
from starledger.sources.parquet import build_partition_filter
from starledger.sources.rewrite import Rewrite

_MONTHLY_GROUP = (*MONTH, "parent_asin", "asin")


def refresh_product_monthly(rewrite: Rewrite, merged: MergeChanges) -> None:
    """Stage the year partitions of the monthly product summary that contain a changed month.

    The same key filter splits both the reviews and the existing summary, avoiding a shuffle join.
    False positives are harmless: those groups are recomputed to the same totals.
    """
    years = {(year,) for year, _ in merged.months}
    is_changed_month = build_partition_filter(MONTH, merged.months)
    existing_df = rewrite.read(tables.PRODUCT_MONTHLY).filter(
        build_partition_filter(["year"], years)
    )
    reviews_df, _ = split_by_keys(
        rewrite.read(tables.SILVER).filter(is_changed_month),
        merged.groups,
        _MONTHLY_GROUP,
    )
    _, unaffected_df = split_by_keys(
        existing_df.filter(is_changed_month), merged.groups, _MONTHLY_GROUP
    )
    recomputed_df = product_monthly(reviews_df).hint("rebalance", "year")
    retained_df = existing_df.filter(~is_changed_month).unionByName(unaffected_df)
    rewrite.replace_partitions(
        tables.PRODUCT_MONTHLY, years, retained_df.unionByName(recomputed_df)
    )


def refresh_curated_zone(rewrite: Rewrite, merged: MergeChanges) -> None:
    """Stage upserts to the base table and refreshes of all four summary tables."""
    rewrite.upsert(
        tables.BASE, join_metadata(merged.rows, rewrite.read(tables.PRODUCT_LABELS))
    )
    refresh_product_monthly(rewrite, merged)
    rewrite.replace_table(
        tables.MONTHLY_STATS, monthly_stats(rewrite.read(tables.PRODUCT_MONTHLY))
    )
    for table in (tables.PARENT_SUMMARY, tables.PRODUCT_SUMMARY):
        source_table, summarize = DERIVATIONS[table]
        recomputed_df = summarize(
            _filter_by_affected_parents(rewrite.read(source_table), merged, "left_semi")
        )
        rewrite.replace_table(
            table,
            _filter_by_affected_parents(
                rewrite.read(table), merged, "left_anti"
            ).unionByName(recomputed_df),
        )


def _filter_by_affected_parents(
    df: DataFrame, merged: MergeChanges, how: str
) -> DataFrame:
    """Semi-join or anti-join ``df`` with the parents affected by the merge. The join is null-safe."""
    join_key = F.struct("parent_asin").alias("parent")
    salt_cols = [name for name in ("parent_asin", *REVIEW_KEY) if name in df.columns]
    return lookup_join(
        df.select("*", join_key),
        merged.parents.select(join_key),
        "parent",
        how,
        salt_cols,
    ).drop("parent")
