"""Test that approximate results stay within their error bounds relative to exact results."""

import pytest

from starledger.operators import estimates
from starledger.operators.vocabulary import find_frequent_terms
from starledger.session import create_local_df
from tests.support import base, review, collect_rows


@pytest.fixture(scope="module")
def large_folder(data_root):
    return str(data_root / "sf0.1")


def test_distinct_parent_count_includes_empty_string_and_excludes_null(spark):
    null_parent_review = review(parent_asin=None, at="2022-01-01")
    reviews_df = base(
        spark, null_parent_review, review(parent_asin="", asin="VARIANT002")
    )
    assert collect_rows(
        estimates.approx_distinct_reviewers(reviews_df), "year", "reviewers", "parents"
    ) == [
        (None, 1, 1),
        (2022, 1, 0),
        (2023, 1, 1),
    ]


def test_quantiles_are_exact_for_small_input_with_edge_cases(spark):
    reviews_df = base(
        spark,
        *(review(user_id=str(i), helpful_vote=None, text="📚") for i in range(8)),
        review(user_id="tab", helpful_vote=3, text="\t\t"),
        review(user_id="long", helpful_vote=2**31 - 1, text="x" * 30_000),
    )
    assert collect_rows(
        estimates.approx_review_quantiles(estimates.text_lengths(reviews_df))
    ) == [
        ("Books", "helpful_vote", 10, 0, 3, 2**31 - 1),
        ("Books", "text_length", 10, 1, 2, 30_000),
    ]


def test_term_frequency_counts_repeats_within_a_review(spark):
    documents = [["again"] * 7, [], None, ["edge", "rare"], ["edge"]]
    reviews_df = create_local_df(spark, zip(documents), "terms array<string>")
    assert collect_rows(find_frequent_terms(reviews_df, min_share=0.2)) == [
        ("again", 7, 10),
        ("edge", 2, 10),
    ]
