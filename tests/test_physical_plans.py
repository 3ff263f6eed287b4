"""Test physical plan properties that affect job scalability."""

import re

import pytest

from starledger.operators import audits, review_reports, sampling, summaries
from starledger.operators.sentiment import score_sentiment
from starledger.operators.terms import extract_review_terms
from starledger.queries.dataset import ADMISSION, Dataset, create_scratch_warehouse
from starledger.sources import tables
from starledger.sources.json_lines import read_reviews
from tests.support import explain_plan, review, write_lines


@pytest.fixture(scope="module")
def data(spark, small_folder):
    return Dataset(spark, small_folder)


@pytest.fixture(scope="module")
def stored_base(spark, data):
    return create_scratch_warehouse(spark).store(tables.BASE, data.base())


def steps(df) -> list[str]:
    """Return the physical plan's operator names, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def get_scan_property(df, name: str) -> str:
    return re.search(rf"^{name}: (.*)$", explain_plan(df), re.MULTILINE)[1]


def test_deduplication_applies_window_group_limit_before_single_shuffle(data):
    operators = steps(data.silver())
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert "GreaterThanOrEqual(timestamp" in get_scan_property(
        data.silver(), "PushedFilters"
    )


def test_rating_report_prunes_text_columns_before_shuffle(data):
    exchange_input = re.search(
        r"\) Exchange\nInput.*", explain_plan(data.silver(["year", "rating"]))
    )[0]
    assert "rating" in exchange_input
    assert "text" not in exchange_input


def test_parses_json_once_despite_downstream_filters(spark, tmp_path):
    valid_df = ADMISSION.valid(read_reviews(spark, write_lines(tmp_path, review())))
    assert explain_plan(valid_df).count("from_json") == 1


def test_counts_use_partition_pruning_or_predicate_pushdown(stored_base):
    assert "= 6" in get_scan_property(
        audits.count_by_partition(stored_base, 6), "PartitionFilters"
    )
    assert ">= 2023" in get_scan_property(
        sampling.sample_size_check(stored_base, 2023, 2023), "PartitionFilters"
    )
    key_count_df = audits.count_by_key(stored_base, "VARIANT001")
    assert "EqualTo(asin,VARIANT001)" in get_scan_property(
        key_count_df, "PushedFilters"
    )
    assert get_scan_property(key_count_df, "ReadSchema") == "struct<asin:string>"


@pytest.mark.parametrize(
    "summarize",
    [summaries.product_monthly, summaries.product_summary, summaries.parent_summary],
)
def test_summaries_prune_text_columns_and_aggregate_before_shuffle(
    stored_base, summarize
):
    summary_df = summarize(stored_base)
    operators = steps(summary_df)
    assert "text" not in get_scan_property(summary_df, "ReadSchema")
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert "Sort" not in operators


def test_ranking_applies_window_group_limit_before_shuffle(stored_base):
    operators = steps(review_reports.most_helpful_reviews(stored_base))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_terms_and_sentiment_each_use_one_arrow_pass_and_no_shuffle(data, stored_base):
    terms_df = extract_review_terms(stored_base, data.lexicon())
    for df in (terms_df, score_sentiment(stored_base, data.sentiment_model())):
        operators = steps(df)
        assert operators.count("ArrowEvalPython") == 1
        assert not {"Exchange", "BatchEvalPython"} & set(operators)
