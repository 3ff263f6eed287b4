"""UTC date and timestamp helpers, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400


def epoch_millis(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def instant(moment: datetime | None) -> Column:
    """Convert a datetime to a timestamp column. For ``None``, use the query or micro-batch start time."""
    return (
        F.timestamp_millis(F.lit(epoch_millis(moment)))
        if moment
        else F.current_timestamp()
    )


def within_years(millis: Column, first_year: int, last_year: int) -> Column:
    """Check whether epoch milliseconds fall in an inclusive range of UTC years. Supports predicate pushdown."""
    start = epoch_millis(datetime(first_year, 1, 1))
    end = epoch_millis(datetime.max.replace(year=last_year))
    return millis.between(start, end)


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, or null outside years 1 to 9999."""
    return F.when(
        within_years(millis, 1, 9999), F.timestamp_millis(millis - millis % 1000)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_index() -> Column:
    """Combine ``year`` and ``month`` into an index that increases by one each calendar month."""
    return F.col("year") * 12 + F.col("month")
