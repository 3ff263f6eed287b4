"""Warehouse table definitions: zone, schema and storage layout."""

from dataclasses import dataclass, field

from starledger import schemas
from starledger.schemas import MONTH, REVIEW_KEY, Schema
from starledger.sources.parquet import Layout

ZONES = ("raw", "processed", "curated")
EDIT_NO = "edit_no"


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition. ``name`` is used for both its directory and its catalog entry.

    ``bookkeeping`` columns are stored in the files for downstream jobs but are excluded from the
    catalog schema. A table with a unique ``key`` supports small upserts through :attr:`edits`.
    """

    zone: str
    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    layout: Layout = "rebalanced"
    bookkeeping: Schema = field(default_factory=dict)
    key: tuple[str, ...] = ()

    @property
    def edits(self) -> "Table":
        """The companion table of uncompacted inserts and updates, with one partition per upsert.

        ``replaces`` identifies the partition that held the row's previous version, if any.
        """
        edit_columns = {
            "replaces": f"struct<{schemas.to_ddl(self.partition_schema)}>",
            EDIT_NO: "int",
        }
        return Table(
            self.zone, f"{self.name}_edits", self.file_schema | edit_columns, (EDIT_NO,)
        )

    @property
    def file_schema(self) -> Schema:
        """The full stored schema, including bookkeeping columns."""
        return {**self.schema, **self.bookkeeping}

    @property
    def partition_schema(self) -> Schema:
        """The schema of the partition columns."""
        return {name: self.schema[name] for name in self.partition_by}


# review_time has only second precision; merges need the millisecond timestamp to order versions.
SILVER = Table(
    "processed",
    "silver_reviews",
    schemas.SILVER,
    MONTH,
    bookkeeping={"timestamp": "bigint"},
    key=REVIEW_KEY,
)
QUARANTINE = Table(
    "processed", "quarantine_reviews", schemas.QUARANTINE, (*MONTH, "validation_error")
)
PRODUCT_LABELS = Table("processed", "product_labels", schemas.PRODUCT_LABELS)

BASE = Table(
    "curated", "base_reviews", schemas.BASE, MONTH, sort_by=("asin",), key=REVIEW_KEY
)
PRODUCT_MONTHLY = Table(
    "curated", "product_monthly", schemas.PRODUCT_MONTHLY, ("year",)
)
PARENT_SUMMARY = Table("curated", "parent_summary", schemas.PARENT_SUMMARY)
# Partitions are heavily skewed: most keys share a first letter, so one holds nearly the whole table.
PRODUCT_SUMMARY = Table(
    "curated",
    "product_summary",
    schemas.PRODUCT_SUMMARY,
    ("first_letter_parent_asin",),
    sort_by=("parent_asin", "asin"),
    layout="ranges",
)
MONTHLY_STATS = Table("curated", "monthly_stats", schemas.MONTHLY_STATS)
ENRICHED = Table("curated", "enriched_reviews", schemas.ENRICHED, MONTH)
MONTHLY_SENTIMENT = Table(
    "curated", "monthly_sentiment", schemas.MONTHLY_SENTIMENT, ("year",)
)

# Partitioned by delivery so that reprocessing a delivery overwrites its rejected rows.
DELIVERY_QUARANTINE = Table(
    "processed",
    "delivery_quarantine",
    {**schemas.QUARANTINE, "delivery": "string"},
    ("delivery",),
)

INGESTED_REVIEWS = Table("processed", "ingested_reviews", schemas.CLEAN, MONTH)
INGESTED_REJECTS = Table(
    "processed", "ingested_rejects", schemas.QUARANTINE, QUARANTINE.partition_by
)
FEED_MONTHLY_STATS = Table("curated", "feed_monthly_stats", schemas.MONTHLY_STATS)
FEED_CATEGORY_DAILY = Table("curated", "feed_category_daily", schemas.CATEGORY_DAILY)
FEED_SENTIMENT = Table(
    "curated",
    "feed_sentiment",
    {**schemas.FEED_SENTIMENT, "batch_id": "bigint"},
    ("batch_id",),
)

SUMMARIES = (PRODUCT_MONTHLY, PARENT_SUMMARY, PRODUCT_SUMMARY, MONTHLY_STATS)
