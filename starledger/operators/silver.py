"""The silver layer: the latest valid review for each user and product variant."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions.key_filter import split_by_hash
from starledger.operators.cleaning import add_calendar, parse_review_time
from starledger.operators.ranking import latest_per_key
from starledger.operators.validation import Admission
from starledger.schemas import REVIEW_KEY

# Versions of a review are sorted by these columns, descending, and the first is kept. The
# tie-breakers cover all of a version's content, so the result never depends on arrival order.
VERSION_ORDER = (
    "timestamp",
    "rating",
    "helpful_vote",
    "text_processed",
    "title_processed",
    "parent_asin",
    "verified_purchase",
    "images",
)

VERSIONED_COLUMNS = (*schemas.SILVER, "timestamp")


def standardize_text(df: DataFrame) -> DataFrame:
    """Add lowercase copies of the title and text."""
    return df.withColumns(
        {"title_processed": F.lower("title"), "text_processed": F.lower("text")}
    )


def get_latest_versions(
    valid_reviews: DataFrame,
    columns: Iterable[str] = VERSIONED_COLUMNS,
    keys_first: bool = False,
) -> DataFrame:
    """Return the requested silver columns for the latest version of each review.

    Tie-breakers after the last requested column cannot affect the result, so they are neither
    read nor shuffled: a ratings report, for example, never shuffles review text. Calendar columns
    are likewise left out of the shuffle and recomputed afterwards.

    With ``keys_first``, a key-only scan finds the reviews with multiple versions, and the rest skip
    the shuffle. This reads the input three times, which is worthwhile for full rows from storage.
    """
    columns = list(columns)
    last_index = max(
        (i for i, name in enumerate(VERSION_ORDER) if name in columns), default=0
    )
    order_by = VERSION_ORDER[: last_index + 1]
    versions = standardize_text(valid_reviews).select(*REVIEW_KEY, *order_by)
    if keys_first:
        key_hash = F.xxhash64(*REVIEW_KEY)
        duplicate_hashes = (
            versions.groupBy(key_hash.alias("hash"))
            .count()
            .filter("count > 1")
            .select("hash")
        )
        duplicate_candidates, unique_reviews = split_by_hash(
            versions, key_hash, duplicate_hashes
        )
        latest_versions = unique_reviews.unionByName(
            latest_per_key(duplicate_candidates, REVIEW_KEY, order_by)
        )
    else:
        latest_versions = latest_per_key(versions, REVIEW_KEY, order_by)
    return add_calendar(parse_review_time(latest_versions)).select(*columns)


def silver_reviews(
    raw: DataFrame,
    admission: Admission,
    columns: Iterable[str] = VERSIONED_COLUMNS,
    keys_first: bool = False,
) -> DataFrame:
    """Clean, validate, then deduplicate, so that an invalid edit never supersedes a valid review."""
    return get_latest_versions(admission.valid(raw), columns, keys_first)


def get_upsert_records(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming reviews that are new or supersede their current version.

    Both inputs must have one row per review and include ``timestamp``. The superseded row is
    returned in the ``replaced`` struct, which is null for inserts. The semi join runs first so that
    a small batch can filter the current table without shuffling it.
    """
    existing_versions = current.join(incoming, list(REVIEW_KEY), "left_semi").select(
        *REVIEW_KEY, F.struct(*VERSIONED_COLUMNS).alias("replaced")
    )
    existing_sort_key = F.struct(
        *(F.col("replaced")[name].alias(name) for name in VERSION_ORDER)
    )
    should_upsert = F.col("replaced").isNull() | (
        F.struct(*VERSION_ORDER) > existing_sort_key
    )
    return incoming.join(existing_versions, list(REVIEW_KEY), "left").filter(
        should_upsert
    )


def compute_silver_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the inserts and updates needed to sync a downstream copy of silver after a batch."""
    old = F.col("replaced")
    old_row = F.struct(*(old[name].alias(name) for name in schemas.SILVER))
    change_cols = [
        column
        for name in ("rating", "review_time", "parent_asin")
        for column in (old[name].alias(f"old_{name}"), F.col(name).alias(f"new_{name}"))
    ]
    return (
        get_upsert_records(current, incoming)
        .filter(~F.struct(*schemas.SILVER).eqNullSafe(old_row))
        .select(
            *REVIEW_KEY,
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            *change_cols,
        )
    )
