"""Sketch-based estimates. Only fixed-size sketches are shuffled, never the reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.schemas import TEXT_COLUMN

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_reviewers(base: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct users and parents per main category, by year and overall (null year).

    The overall row merges the yearly HyperLogLog sketches. With 14 bits the standard error is about 0.8%.
    """

    def build_sketch(name: str) -> Column:
        # Hash first because the sketch skips empty strings, which are valid keys here.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed, precision_bits)

    yearly_sketches = base.groupBy("main_category", "year").agg(
        F.count("*").alias("total_reviews"),
        build_sketch("user_id").alias("reviewers"),
        build_sketch("parent_asin").alias("parents"),
    )
    grouping_sets = [["main_category", "year"], ["main_category"]]
    return yearly_sketches.groupingSets(grouping_sets, "main_category", "year").agg(
        F.sum("total_reviews").alias("total_reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers"),
        F.hll_sketch_estimate(F.hll_union_agg("parents")).alias("parents"),
    )


def text_lengths(reviews: DataFrame) -> DataFrame:
    """Replace each review's text with its ``text_length`` in code points."""
    return reviews.withColumn("text_length", F.length(TEXT_COLUMN)).drop(TEXT_COLUMN)


def approx_review_quantiles(
    reviews: DataFrame,
    measures: Sequence[str] = ("helpful_vote", "text_length"),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate the median and upper percentiles of numeric columns, one row per main category and column.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = reviews.groupBy("main_category").agg(
        F.count("*").alias("review_count"),
        *(
            F.percentile_approx(name, list(QUANTILES.values()), accuracy).alias(name)
            for name in measures
        ),
    )
    unpivoted = percentiles.unpivot(
        ["main_category", "review_count"], list(measures), "measure", "values"
    )
    return unpivoted.select(
        "main_category",
        "measure",
        "review_count",
        *(F.col("values")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
