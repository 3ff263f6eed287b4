"""The columns of every input and stored table, as ordered maps from name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# One user has one current review of one variant.
REVIEW_KEY = ("user_id", "asin")
MONTH = ("year", "month")
TEXT_COLUMN = "text_processed"

# Inputs

REVIEW = {
    "rating": "float",
    "title": "string",
    "text": "string",
    "images": "array<string>",
    "asin": "string",
    "parent_asin": "string",
    "user_id": "string",
    "timestamp": "bigint",
    "verified_purchase": "boolean",
    "helpful_vote": "int",
}

PRODUCT = {
    "main_category": "string",
    "title": "string",
    "average_rating": "float",
    "rating_number": "int",
    "features": "array<string>",
    "description": "array<string>",
    "price": "float",
    "images": "array<map<string,string>>",
    "videos": "array<map<string,string>>",
    "store": "string",
    "categories": "array<string>",
    "details": "map<string,string>",
    "parent_asin": "string",
    "bought_together": "array<string>",
}

FEED = {"feed_id": "bigint", "batch_no": "int", "arrived_at": "timestamp", **REVIEW}

# Processed zone

CALENDAR = {
    "review_time": "timestamp",
    "year": "int",
    "month": "int",
    "day": "int",
    "date_str": "string",
}

CLEAN = {**REVIEW, **CALENDAR}

QUARANTINE = {**CLEAN, "validation_error": "string"}

SILVER = {
    "rating": "float",
    "title_processed": "string",
    "text_processed": "string",
    "images": "array<string>",
    "asin": "string",
    "parent_asin": "string",
    "user_id": "string",
    "verified_purchase": "boolean",
    "helpful_vote": "int",
    **CALENDAR,
}

LABELS = {
    "parent_title": "string",
    "main_category": "string",
    "parent_category": "string",
}

PRODUCT_LABELS = {"parent_asin": "string", **LABELS}

# Curated zone

BASE = {
    "parent_asin": "string",
    "asin": "string",
    "user_id": "string",
    "review_time": "timestamp",
    "year": "int",
    "month": "int",
    "date_str": "string",
    "rating": "float",
    "helpful_vote": "int",
    "verified_purchase": "boolean",
    "text_processed": "string",
    **LABELS,
    "images": "array<string>",
}

REVIEW_TIME_RANGE = {"first_review_time": "timestamp", "last_review_time": "timestamp"}

TOTALS = {
    "total_reviews": "bigint",
    "avg_rating": "double",
    "total_helpful_votes": "bigint",
    "total_verified_reviews": "bigint",
}

PRODUCT_MONTHLY = {
    "year": "int",
    "month": "int",
    "parent_asin": "string",
    "asin": "string",
    **TOTALS,
}

PARENT_SUMMARY = {
    **PRODUCT_LABELS,
    **REVIEW_TIME_RANGE,
    "num_variants": "bigint",
    **TOTALS,
    "rating_distribution": "map<float,bigint>",
}

PRODUCT_SUMMARY = {
    "parent_asin": "string",
    "asin": "string",
    "parent_title": "string",
    "parent_category": "string",
    **REVIEW_TIME_RANGE,
    **TOTALS,
    "rating_distribution": "map<float,bigint>",
    "first_letter_parent_asin": "string",
}

MONTHLY_STATS = {
    "year": "int",
    "month": "int",
    "total_reviews": "bigint",
    "avg_rating": "double",
    "total_helpful_votes": "bigint",
}

SENTIMENT = {"sentiment_label": "string", "sentiment_score": "double"}

ENRICHED = {**BASE, **SENTIMENT, "dominant_topic": "int", "topic_keywords": "string"}

MONTHLY_SENTIMENT = {
    "year": "int",
    "month": "int",
    "sentiment_label": "string",
    "review_count": "bigint",
}

# Tables kept by streams

CATEGORY_DAILY = {
    "date_str": "string",
    "main_category": "string",
    "submissions": "bigint",
    "avg_rating": "double",
    "late_submissions": "bigint",
}

FEED_SENTIMENT = {
    "feed_id": "bigint",
    "user_id": "string",
    "asin": "string",
    "review_time": "timestamp",
    **SENTIMENT,
}


def to_ddl(schema: Schema) -> str:
    """The schema as a DDL string, which readers and ``CREATE TABLE`` both accept."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
