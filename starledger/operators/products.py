"""Product labels from the catalog dump, and the base layer that joins them to reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions.text import is_not_blank, trim_or_default
from starledger.operators.joins import lookup_join
from starledger.operators.ranking import deduplicate_by_key

# Default values for labels missing from the catalog.
UNKNOWN_LABELS = {
    "parent_title": "[Unknown Parent Title]",
    "main_category": "[Unknown Main Category]",
    "parent_category": "[Unknown Parent Category]",
}


def leaf_category() -> Column:
    """Return the last element of ``categories``, or null if the array is null or empty."""
    return F.try_element_at("categories", F.lit(-1))


def extract_labels(products: DataFrame) -> DataFrame:
    """Select the trimmed key and labels from catalog rows with a non-blank key, keeping duplicates."""
    sources = {
        "parent_title": F.col("title"),
        "main_category": F.col("main_category"),
        "parent_category": leaf_category(),
    }
    return products.filter(is_not_blank(F.col("parent_asin"))).select(
        F.trim("parent_asin").alias("parent_asin"),
        *(
            trim_or_default(source, UNKNOWN_LABELS[name]).alias(name)
            for name, source in sources.items()
        ),
    )


def prepare_metadata(products: DataFrame) -> DataFrame:
    """Deduplicate labels by parent, keeping the entire row that sorts first when rows conflict."""
    return deduplicate_by_key(extract_labels(products), ["parent_asin"])


def join_metadata(
    df: DataFrame,
    labels: DataFrame,
    spread_by: Sequence[str] = schemas.REVIEW_KEY,
    keys_like: DataFrame | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Add the label columns using :func:`lookup_join`, filling unmatched rows with defaults."""
    return lookup_join(
        df, labels, "parent_asin", "left", spread_by, keys_like, fits
    ).fillna(UNKNOWN_LABELS)


def base_reviews(
    silver: DataFrame,
    labels: DataFrame,
    keys_like: DataFrame | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Build the base layer: one row per silver review, enriched with product title and categories."""
    return join_metadata(silver, labels, keys_like=keys_like, fits=fits).select(
        *schemas.BASE
    )


def with_default_labels(silver: DataFrame) -> DataFrame:
    """Project to the base schema with default labels, for :func:`relabel` to populate later."""
    defaults = {name: F.lit(label) for name, label in UNKNOWN_LABELS.items()}
    return silver.withColumns(defaults).select(*schemas.BASE)


def relabel(
    df: DataFrame,
    labels: DataFrame,
    keys_like: DataFrame | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Apply ``labels`` to review or summary rows by parent, leaving unmatched rows unchanged."""
    spread_by = [
        name for name in ("parent_asin", *schemas.REVIEW_KEY) if name in df.columns
    ]
    label_cols = [name for name in schemas.LABELS if name in df.columns]
    new_labels = labels.select(
        "parent_asin", *(F.col(name).alias(f"new_{name}") for name in label_cols)
    )
    joined = lookup_join(
        df, new_labels, "parent_asin", "left", spread_by, keys_like, fits
    )
    return joined.withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in label_cols}
    ).select(df.columns)


def merge_labels(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the labels from a newer crawl into the current labels, returning all parents.

    ``action`` is inserted, updated or unchanged. ``relabels`` flags parents whose reviews need
    new labels; it is false for a new parent that has only default labels.
    """
    old, new = F.col("old"), F.col("new")
    defaults = F.struct(
        *(F.lit(label).alias(name) for name, label in UNKNOWN_LABELS.items())
    )
    joined = current.select("parent_asin", F.struct(*schemas.LABELS).alias("old")).join(
        incoming.select("parent_asin", F.struct(*schemas.LABELS).alias("new")),
        "parent_asin",
        "full",
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return joined.select(
        "parent_asin",
        *(F.coalesce(new, old)[name].alias(name) for name in schemas.LABELS),
        action.alias("action"),
        (new.isNotNull() & (new != F.coalesce(old, defaults))).alias("relabels"),
    )
