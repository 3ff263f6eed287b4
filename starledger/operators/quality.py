"""Data quality reports on input issues and data dropped during ingestion."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField

from starledger import schemas
from starledger.functions.arrays import evaluate_once
from starledger.functions.calendar import millis_to_timestamp
from starledger.functions.json import parse_json_map
from starledger.functions.measures import share_of_total, total
from starledger.functions.text import is_not_blank
from starledger.operators.cleaning import (
    clean_fields,
    has_plausible_date,
    parse_review_time,
)
from starledger.operators.products import extract_labels
from starledger.operators.validation import (
    Admission,
    get_validation_rules,
    validate_reviews,
)
from starledger.schemas import MONTH, REVIEW_KEY

# Maps each validation rule to the report column that counts its violations.
RULE_COLUMNS = {
    "Invalid Rating": "invalid_rating",
    "Negative Helpful Vote": "negative_vote",
    "Invalid ASIN Length": "invalid_asin_length",
    "Future Timestamp": "future_timestamp",
}

# Pattern for JSON string literals, and the prefix that distinguishes them from other values.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
# Maps a JSON value's first character to its type; any other character indicates a number.
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def cleaning_funnel(raw: DataFrame, admission: Admission) -> DataFrame:
    """Count raw reviews by outcome (kept, superseded or first failed check) in a single pass."""
    has_valid_date = has_plausible_date(*admission.years)
    reject_reason = (
        F.when(~is_not_blank(F.col("text")), "missing_text")
        .when(F.col("rating").isNull(), "missing_rating")
        .when(~is_not_blank(F.col("asin")), "missing_asin")
        .when(~is_not_blank(F.col("user_id")), "missing_user")
        .when(F.col("timestamp").isNull() | ~has_valid_date, "bad_time")
        .otherwise(F.col("validation_error"))
    )
    validated = validate_reviews(parse_review_time(clean_fields(raw)), admission.as_of)
    is_valid = F.col("fault").isNull()
    # Group invalid rows by rejection reason and valid rows by review key.
    groups = (
        validated.withColumn("fault", reject_reason)
        .groupBy(
            "fault", *(F.when(is_valid, F.col(name)).alias(name) for name in REVIEW_KEY)
        )
        .count()
    )
    retained_count = is_valid.cast("bigint")
    outcome_counts = F.create_map(
        F.lit("kept"),
        retained_count,
        F.coalesce("fault", F.lit("superseded")),
        F.col("count") - retained_count,
    )
    return (
        groups.select(F.explode(outcome_counts).alias("fate", "rows"))
        .groupBy("fate")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
        .withColumn("share", share_of_total("row_count"))
    )


def validation_rule_rates(cleaned_reviews: DataFrame, as_of: datetime) -> DataFrame:
    """Report monthly violations of each rule. A row counts toward every rule it violates."""
    rules = get_validation_rules(as_of)
    return (
        validate_reviews(cleaned_reviews, as_of)
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("clean_rows"),
            *(
                F.count_if(is_violated).alias(RULE_COLUMNS[reason])
                for reason, is_violated in rules.items()
            ),
            F.count("validation_error").alias("rejected_rows"),
        )
        .withColumn("reject_rate", F.col("rejected_rows") / F.col("clean_rows"))
    )


def raw_field_profile(df: DataFrame) -> DataFrame:
    """Profile each column's null, blank and padded counts and maximum length in a single pass."""
    profiles = F.array(*(_profile_field(field) for field in df.schema))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _profile_field(field: StructField) -> Column:
    value = F.col(field.name)
    length = F.lit(None).cast("int")
    is_blank = F.lit(False)
    is_padded = F.lit(False)
    if isinstance(field.dataType, StringType):
        length = F.length(value)
        is_blank = F.trim(value) == ""
        is_padded = ~is_blank & (value.startswith(" ") | value.endswith(" "))
    elif isinstance(field.dataType, ArrayType | MapType):
        length = F.when(value.isNotNull(), F.size(value))
        is_blank = length == 0
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(is_blank).alias("blank_count"),
        F.count_if(is_padded).alias("padded_count"),
        F.max(length).alias("max_length"),
    )


def json_field_drift(
    lines: DataFrame, known_fields: Iterable[str], column: str = "value"
) -> DataFrame:
    """Detect schema drift by counting lines per top-level field and JSON type.

    Lines are parsed as string maps, where ``5`` and ``"5"`` are indistinguishable, so every string,
    including field names, is first prefixed with a marker. Malformed lines are ignored.
    """
    marked_json = F.regexp_replace(
        column, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    members = F.map_entries(parse_json_map(marked_json))
    # For duplicate keys, keep the last occurrence, which comes first in the reversed array.
    is_last = (
        F.array_position(F.col("names"), F.col("member.key")) == F.col("position") + 1
    )
    first_character = F.substring("member.value", 1, 1)
    json_type = F.when(first_character.isNull(), "null")
    for character, type_name in _JSON_TYPES.items():
        json_type = json_type.when(first_character == character, type_name)
    return (
        lines.select(evaluate_once(F.reverse(members)).alias("members"))
        .select(F.col("members.key").alias("names"), "members")
        .select("names", F.posexplode("members").alias("position", "member"))
        .filter(is_last)
        .groupBy(
            F.substr("member.key", F.lit(len(_STRING_MARKER) + 1)).alias("member_name"),
            json_type.otherwise("number").alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"))
        .withColumn("in_schema", F.col("member_name").isin(*known_fields))
    )


def review_edit_history(valid_reviews: DataFrame) -> DataFrame:
    """Return reviews submitted more than once, with their first and last ratings."""
    versions = valid_reviews.groupBy(*REVIEW_KEY, "timestamp").agg(
        F.count("*").alias("copies"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    return (
        versions.groupBy(*REVIEW_KEY)
        .agg(
            F.sum("copies").alias("submissions"),
            F.count("*").alias("versions"),
            millis_to_timestamp(F.min("timestamp")).alias("first_review_time"),
            millis_to_timestamp(F.max("timestamp")).alias("last_review_time"),
            F.min_by("lowest", "timestamp").alias("first_rating"),
            F.max_by("highest", "timestamp").alias("last_rating"),
        )
        .filter(F.col("submissions") > 1)
    )


def metadata_coverage(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Count the reviews, catalog rows and distinct label sets for each parent."""
    review_parents = silver.select("parent_asin", F.lit(1).alias("reviews"))
    label_counts = (
        extract_labels(products)
        .groupBy(*schemas.PRODUCT_LABELS)
        .agg(F.count("*").alias("copies"))
    )
    status = (
        F.when(F.col("catalog_rows") == 0, "no_metadata")
        .when(F.col("review_count") == 0, "no_reviews")
        .otherwise("matched")
    )
    return (
        review_parents.unionByName(label_counts, allowMissingColumns=True)
        .groupBy("parent_asin")
        .agg(
            F.count("reviews").alias("review_count"),
            total("copies").alias("catalog_rows"),
            F.count("copies").alias("label_versions"),
        )
        .withColumn("status", status)
    )
