"""Validate and clean raw reviews. Every step is row-level and supports both batch and streaming."""

from collections.abc import Sequence
from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import utc_date, millis_to_timestamp, within_years
from starledger.functions.text import is_not_blank, trim_or_default

MIN_REVIEW_YEAR = 1990
DEFAULT_TITLE = "[no title]"


def require_fields(
    df: DataFrame,
    non_null: Sequence[str] = ("rating",),
    non_blank: Sequence[str] = ("text", "asin", "user_id"),
) -> DataFrame:
    """Drop rows that are missing a required field."""
    is_valid = F.lit(True)
    for name in non_null:
        is_valid &= F.col(name).isNotNull()
    for name in non_blank:
        is_valid &= is_not_blank(F.col(name))
    return df.filter(is_valid)


def has_plausible_date(first: int = MIN_REVIEW_YEAR, last: int | None = None) -> Column:
    """Check whether ``timestamp`` falls within an inclusive range of UTC years.

    The upper bound defaults to next year, evaluated at the time of each query or micro-batch.
    """
    millis = F.col("timestamp")
    if last is not None:
        return within_years(millis, first, last)
    next_year = F.year(utc_date(F.current_timestamp())) + 1
    return within_years(millis, first, MAXYEAR) & (
        F.year(utc_date(millis_to_timestamp(millis))) <= next_year
    )


def filter_year_range(
    df: DataFrame, first: int = MIN_REVIEW_YEAR, last: int | None = None
) -> DataFrame:
    """Keep rows whose ``timestamp`` falls within the year range."""
    return df.filter(has_plausible_date(first, last))


def clean_fields(df: DataFrame) -> DataFrame:
    """Trim string columns and fill in defaults for a missing title, vote count or image list."""
    return df.withColumns(
        {
            **{
                name: F.trim(name)
                for name in ("text", "asin", "parent_asin", "user_id")
            },
            "title": trim_or_default(F.col("title"), DEFAULT_TITLE),
            "helpful_vote": F.coalesce("helpful_vote", F.lit(0)),
            "images": F.coalesce("images", F.array()),
        }
    )


def parse_review_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``review_time`` from epoch milliseconds, truncated to seconds, or null if invalid."""
    return df.withColumn("review_time", millis_to_timestamp(F.col(column)))


def add_calendar(df: DataFrame) -> DataFrame:
    """Add the UTC ``year``, ``month``, ``day`` and ``date_str`` of ``review_time``."""
    date = utc_date(F.col("review_time"))
    return df.withColumns(
        {
            "year": F.year(date),
            "month": F.month(date),
            "day": F.dayofmonth(date),
            "date_str": date.cast("string"),
        }
    )


def clean_reviews(
    raw_reviews: DataFrame,
    first_year: int = MIN_REVIEW_YEAR,
    last_year: int | None = None,
) -> DataFrame:
    """Drop invalid reviews, clean fields and add date columns. Duplicates and extra columns are kept."""
    return (
        raw_reviews.transform(require_fields)
        .transform(filter_year_range, first_year, last_year)
        .transform(clean_fields)
        .transform(parse_review_time)
        .transform(add_calendar)
    )
