import math
from collections import Counter

import pytest

from starledger.operators import sampling
from starledger.queries import samples
from starledger.queries.dataset import Dataset
from tests.support import assert_same_rows, review, collect_rows, silver


def make_reviews(count: int, **overrides) -> list[dict]:
    return [review(user_id=f"{overrides}{i}", **overrides) for i in range(count)]


def test_counts_reviews_per_parent_after_year_and_rating_filters(spark, caplog):
    reviews_df = silver(
        spark,
        *make_reviews(20, parent_asin=""),
        *make_reviews(25, parent_asin=None),
        *make_reviews(19, parent_asin="SHORT"),
        *make_reviews(5, parent_asin="SHORT", rating=4.5),
        *make_reviews(5, parent_asin="SHORT", at="2021-12-31"),
    )
    assert (
        collect_rows(sampling.purposive_sample(reviews_df), "parent_asin")
        == [("",)] * 20
    )
    assert "only 20 reviews" in caplog.text
    assert (
        sampling.purposive_sample(reviews_df, sampling.SampleRule(ratings=None)).count()
        == 44
    )


def test_empty_sample_raises_error(spark):
    with pytest.raises(sampling.EmptySampleError):
        sampling.purposive_sample(silver(spark, review()))


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [(0, "too_small"), (2, "too_small"), (3, "close"), (5, "close"), (6, "too_large")],
)
def test_sample_size_tolerance_bounds_are_inclusive(spark, rows, verdict):
    result_df = sampling.sample_size_check(
        silver(spark, *make_reviews(rows)), 2023, 2023, target=4
    )
    assert collect_rows(result_df) == [(2023, 2023, rows, 25.0 * rows, verdict)]


def test_fraction_sample_is_proportional_across_months_and_ratings(spark, folder):
    population_df = Dataset(spark, folder).base().filter("year = 2023")
    sample_df = samples.fraction_sample(spark, folder)
    assert sample_df.exceptAll(population_df).isEmpty()
    for column in ("year", "month", "rating"):
        sample_counts = Counter(collect_rows(sample_df, column))
        for group, group_size in Counter(collect_rows(population_df, column)).items():
            assert (
                abs(sample_counts[group] - 0.1 * group_size)
                <= 1.5 * math.sqrt(group_size) + 2
            )


def test_fraction_sample_depends_on_seed_not_partitioning(spark):
    reviews_df = silver(spark, *make_reviews(200))
    sample_df = sampling.fraction_sample(reviews_df, 0.5, seed=1)
    assert_same_rows(
        sampling.fraction_sample(reviews_df.repartition(7), 0.5, seed=1), sample_df
    )
    assert collect_rows(
        sampling.fraction_sample(reviews_df, 0.5, seed=2)
    ) != collect_rows(sample_df)
    assert [
        split_df.count() for split_df in sampling.random_split(reviews_df, 1, seed=1)
    ] == [200, 0]
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.fraction_sample(reviews_df, 10, seed=1)
