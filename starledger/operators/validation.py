"""Business rules that separate valid reviews from those that go to quarantine."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import instant
from starledger.operators.cleaning import (
    MIN_REVIEW_YEAR,
    clean_reviews,
    has_plausible_date,
)

log = logging.getLogger(__name__)

ASIN_LENGTH = 10
DROPPED_METRIC = "dropped_for_date"


@dataclass(frozen=True)
class Admission:
    """Ingestion policy that determines which raw reviews a load accepts.

    Reviews dated outside the year range are dropped as implausible; those after ``as_of`` are
    quarantined. Batch jobs pin ``as_of`` so that all tables and reruns use the same cutoff.
    Streaming jobs pass ``None`` to use the start time of each micro-batch.

    By default the range ends with next year, or with the year after ``as_of`` if that is later.
    """

    as_of: datetime | None
    first_year: int = MIN_REVIEW_YEAR
    last_year: int | None = None

    @property
    def years(self) -> tuple[int, int | None]:
        """The inclusive range of accepted years. A ``None`` upper bound is derived from the current date."""
        if (
            self.last_year is None
            and self.as_of
            and self.as_of.year > datetime.now(UTC).year
        ):
            return self.first_year, self.as_of.year + 1
        return self.first_year, self.last_year

    def pinned(self) -> "Admission":
        """Return a copy with ``as_of`` defaulted to the current time, so that multiple queries share one cutoff."""
        return replace(self, as_of=self.as_of or datetime.now(UTC))

    def log_dropped(self, raw_df: DataFrame) -> None:
        """Warn about raw reviews that will be dropped for out-of-range dates. Only that column is scanned."""
        log_dropped_reviews(raw_df.filter(~has_plausible_date(*self.years)).count())

    def observe_dropped(self, stream: DataFrame) -> DataFrame:
        """Add an observed metric to the stream that counts the ``reviews`` dropped for out-of-range dates."""
        return stream.observe(
            DROPPED_METRIC,
            F.count_if(~has_plausible_date(*self.years)).alias("reviews"),
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Clean raw reviews and add date columns, dropping unusable rows and those outside the year range."""
        return clean_reviews(raw_df, *self.years)

    def check(self, raw_df: DataFrame) -> DataFrame:
        """Clean raw reviews and add ``validation_error``, which is null for valid rows."""
        return validate_reviews(self.clean(raw_df), self.as_of)

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Clean raw reviews and return those that pass validation."""
        return split_valid(self.check(raw_df))[0]


def log_dropped_reviews(reviews: int) -> None:
    """Log a warning with the number of reviews dropped for out-of-range dates, if any."""
    if reviews:
        log.warning(
            "dropping %d reviews that are dated outside the plausible years", reviews
        )


def get_validation_rules(as_of: datetime | None) -> dict[str, Column]:
    """Return the default rules as a mapping from rejection reason to failure condition."""
    return {
        # Spark orders NaN above every number, so it is out of range too.
        "Invalid Rating": ~F.col("rating").between(1, 5),
        "Negative Helpful Vote": F.col("helpful_vote") < 0,
        "Invalid ASIN Length": F.length("asin") != ASIN_LENGTH,
        "Future Timestamp": F.col("review_time") > instant(as_of),
    }


def validate_reviews(
    cleaned_df: DataFrame,
    as_of: datetime | None,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Set ``validation_error`` to the last rule that a review fails, or to null if it passes all rules."""
    rules = get_validation_rules(as_of) if rules is None else rules
    reasons = [F.when(is_violated, reason) for reason, is_violated in rules.items()]
    null_string = F.lit(None).cast("string")
    return cleaned_df.withColumn(
        "validation_error", F.coalesce(*reversed(reasons), null_string)
    )


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into valid and rejected DataFrames. Only the rejected one keeps ``validation_error``."""
    is_valid = F.col("validation_error").isNull()
    return validated_df.filter(is_valid).drop("validation_error"), validated_df.filter(
        ~is_valid
    )
