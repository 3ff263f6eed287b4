"""Review sampling and sample sizing, to limit the cost of text analysis."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.joins import lookup_join
from starledger.schemas import REVIEW_KEY
from starledger.sources.scratch import materialize, materialized

log = logging.getLogger(__name__)

TARGET_ROWS = 2_000_000
SMALL_SAMPLE_ROWS = 1_000
_HASH_RANGE = 2**53


class EmptySampleError(ValueError):
    """Raised when no review matches the sampling rule."""


@dataclass(frozen=True)
class SampleRule:
    """Criteria for sampling recent, clearly positive or negative reviews of frequently reviewed parents.

    ``ratings=None`` keeps every rating. ``min_reviews`` applies to a parent's review count after
    filtering by year and rating.
    """

    years: tuple[int, ...] = (2022, 2023)
    ratings: tuple[float, ...] | None = (1, 2, 4, 5)
    min_reviews: int = 20


DEFAULT_RULE = SampleRule()


def filter_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to the given years. On a stored table, this uses partition pruning."""
    return df.filter(F.col("year").isin(*years))


def filter_ratings(df: DataFrame, ratings: Sequence[float] | None) -> DataFrame:
    """Filter to exactly the given ratings, or keep all rows if ``ratings`` is ``None``."""
    return df if ratings is None else df.filter(F.col("rating").isin(*ratings))


def eligible_parents(df: DataFrame, min_reviews: int) -> DataFrame:
    """Return non-null parents with at least ``min_reviews`` rows, along with their ``review_count``."""
    return (
        df.filter(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin")
        .agg(F.count("*").alias("review_count"))
        .filter(F.col("review_count") >= min_reviews)
    )


def filter_eligible_reviews(reviews: DataFrame, eligible: DataFrame) -> DataFrame:
    """Filter to reviews of the eligible parents."""
    eligible_reviews = lookup_join(
        reviews, eligible.select("parent_asin"), "parent_asin", "left_semi"
    )
    return eligible_reviews.select(*reviews.columns)


def filter_sample_candidates(
    base: DataFrame, rule: SampleRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the rule's year and rating filters, but not its ``min_reviews`` threshold."""
    return filter_ratings(filter_years(base, rule.years), rule.ratings)


def purposive_sample(base: DataFrame, rule: SampleRule = DEFAULT_RULE) -> DataFrame:
    """Return every review that matches the rule, with no random selection.

    Logs the sample size, with a warning if it is too small for reliable topic modeling. Raises
    :class:`EmptySampleError` if the sample is empty.
    """
    candidates = filter_sample_candidates(base, rule)
    eligible = materialize(
        eligible_parents(candidates, rule.min_reviews), "eligible-parents"
    )
    _validate_sample_size(eligible, rule)
    return filter_eligible_reviews(candidates, eligible)


@contextmanager
def held_sample(base: DataFrame, rule: SampleRule) -> Iterator[tuple[DataFrame, int]]:
    """Yield the :func:`purposive_sample` result and its size, cleaning up temporary data on exit."""
    candidates = filter_sample_candidates(base, rule)
    with materialized(
        eligible_parents(candidates, rule.min_reviews), "eligible-parents"
    ) as eligible:
        yield filter_eligible_reviews(candidates, eligible), _validate_sample_size(
            eligible, rule
        )


def _validate_sample_size(eligible: DataFrame, rule: SampleRule) -> int:
    size = eligible.agg(F.sum("review_count")).first()[0]
    if not size:
        raise EmptySampleError(f"no review meets {rule}")
    if size < SMALL_SAMPLE_ROWS:
        log.warning("the sample has only %d reviews", size)
    else:
        log.info("the sample has %d reviews", size)
    return size


def fraction_sample(reviews: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each review with probability ``fraction``."""
    return random_split(reviews, fraction, seed)[0]


def random_split(
    reviews: DataFrame, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into a random sample of the given fraction and the remainder.

    Rows are assigned by hashing the seed and the review key. Unlike ``DataFrame.sample``, the
    result is unaffected by input order, partitioning and task retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not {fraction}")
    key_hash = F.pmod(F.xxhash64(F.lit(seed), *REVIEW_KEY), F.lit(_HASH_RANGE))
    is_sampled = key_hash < int(fraction * _HASH_RANGE)
    return reviews.filter(is_sampled), reviews.filter(~is_sampled)


def count_in_years(reviews: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Return a single row with the ``record_count`` for an inclusive year range."""
    return reviews.filter(F.col("year").between(start_year, end_year)).agg(
        F.count("*").alias("record_count")
    )


def sample_size_check(
    reviews: DataFrame,
    start_year: int,
    end_year: int,
    target: int = TARGET_ROWS,
    tolerance: float = 0.25,
) -> DataFrame:
    """Report whether a year range's row count is close to the target, too small or too large."""
    count = F.col("record_count")
    size_status = (
        F.when(count < target * (1 - tolerance), "too_small")
        .when(count > target * (1 + tolerance), "too_large")
        .otherwise("close")
    )
    return count_in_years(reviews, start_year, end_year).select(
        F.lit(start_year).alias("start_year"),
        F.lit(end_year).alias("end_year"),
        count,
        (100 * count / target).alias("percent_of_target"),
        size_status.alias("verdict"),
    )


def sample_size_options(
    reviews: DataFrame,
    rule: SampleRule = DEFAULT_RULE,
    thresholds: Sequence[int] = (5, 10, 20, 50, 100),
    target: int = TARGET_ROWS,
) -> DataFrame:
    """Compute the sample size for every combination of start year and ``min_reviews`` threshold.

    With years in descending order, a parent contributes its cumulative count in the year it reaches
    a threshold, then its yearly count for each earlier year. Running sums of these increments
    cover every combination in a single pass over the reviews.
    """
    in_scope = (F.col("year") <= max(rule.years)) & F.col("parent_asin").isNotNull()
    yearly_counts = (
        filter_ratings(reviews.filter(in_scope), rule.ratings)
        .groupBy("parent_asin", F.col("year").alias("start_year"))
        .count()
    )
    year_desc = F.desc("start_year")
    running_count = F.col("so_far")
    threshold = F.col("min_reviews")
    was_eligible = running_count - F.col("count") >= threshold
    is_newly_eligible = (running_count >= threshold) & ~was_eligible
    added_rows = (
        F.when(was_eligible, F.col("count"))
        .when(is_newly_eligible, running_count)
        .otherwise(0)
    )
    increments = (
        yearly_counts.withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy("parent_asin").orderBy(year_desc)),
        )
        .withColumn("min_reviews", F.explode(F.lit(list(thresholds))))
        .groupBy("start_year", "min_reviews")
        .agg(
            F.count_if(is_newly_eligible).alias("parents"),
            F.sum(added_rows).alias("rows"),
        )
    )
    cumulative_window = Window.partitionBy("min_reviews").orderBy(year_desc)
    sample_rows = F.sum("rows").over(cumulative_window)
    return increments.select(
        "start_year",
        "min_reviews",
        F.sum("parents").over(cumulative_window).alias("eligible_parents"),
        sample_rows.alias("sample_rows"),
        (100 * sample_rows / target).alias("percent_of_target"),
    )
