import itertools
import random

import pytest

from starledger.operators.silver import (
    compute_silver_changes,
    silver_reviews,
    get_upsert_records,
)
from starledger.queries.dataset import ADMISSION
from tests.support import assert_same_rows, review, reviews, collect_rows, silver

# (column, losing value, winning value) for each tie-break column, in order of precedence.
TIE_BREAK_CASES = [
    ("timestamp", 1_680_000_000_001, 1_680_000_000_002),
    ("rating", 4.0, 4.5),
    ("helpful_vote", 1, 2),
    ("text", "apple", "Banana"),
    ("title", "\uffff", "📚"),
    ("parent_asin", None, ""),
    ("verified_purchase", None, False),
    ("images", [None, "z"], ["a"]),
]


def make_tie_break_pairs() -> tuple[list[dict], list[dict]]:
    """Build a losing and a winning review for each tie-break column, with all later columns favouring the loser."""
    losers, winners = [], []
    for i, (column, low, high) in enumerate(TIE_BREAK_CASES):
        later_cases = TIE_BREAK_CASES[i + 1 :]
        losers.append(
            review(
                user_id=column,
                **{column: low},
                **{name: value for name, _, value in later_cases},
            )
        )
        winners.append(
            review(
                user_id=column,
                **{column: high},
                **{name: value for name, value, _ in later_cases},
            )
        )
    return losers, winners


def test_deduplication_breaks_ties_by_column_precedence(spark):
    losers, winners = make_tie_break_pairs()
    assert_same_rows(silver(spark, *losers, *winners, *losers), silver(spark, *winners))


def test_upsert_uses_same_version_order_as_full_load(spark):
    losers_df, winners_df = (
        silver(spark, *records) for records in make_tie_break_pairs()
    )
    assert get_upsert_records(losers_df, winners_df).count() == len(TIE_BREAK_CASES)
    assert get_upsert_records(winners_df, losers_df).isEmpty()
    assert get_upsert_records(winners_df, winners_df).isEmpty()


def test_invalid_update_does_not_replace_valid_review(spark):
    silver_df = silver(spark, review(rating=2.0), review(rating=9.0, at="2023-06-01"))
    assert collect_rows(silver_df, "rating", "month") == [(2.0, 3)]


def test_keys_are_trimmed_and_case_sensitive(spark):
    silver_df = silver(
        spark,
        review(user_id="ann"),
        review(user_id=" ann "),
        review(user_id="Ann", text="ÜBER"),
    )
    assert collect_rows(silver_df, "user_id", "text_processed") == [
        ("Ann", "über"),
        ("ann", "a fine book"),
    ]


@pytest.mark.parametrize(
    "columns", [["year"], ["rating"], ["helpful_vote", "month"], ["parent_asin"]]
)
def test_column_pruning_preserves_values(spark, columns):
    names = [name for name, _, _ in TIE_BREAK_CASES]
    versions = list(itertools.product(*(values for _, *values in TIE_BREAK_CASES)))
    sample = random.Random(1).sample(versions, 120)
    raw_df = reviews(
        spark,
        *(
            review(user_id=str(i % 20), **dict(zip(names, v)))
            for i, v in enumerate(sample)
        ),
    )
    selected = ["user_id", *columns]
    assert_same_rows(
        silver_reviews(raw_df, ADMISSION, selected),
        silver_reviews(raw_df, ADMISSION).select(selected),
    )


def test_change_detection_ignores_stale_and_unchanged_records(spark):
    current_df = silver(
        spark,
        *(review(user_id=name) for name in ("edited", "stale", "same", "same second")),
    )
    incoming_df = silver(
        spark,
        review(user_id="edited", rating=1.0, at="2023-04-01"),
        review(user_id="stale", rating=1.0, at="2022-01-01"),
        review(user_id="same"),
        review(user_id="same second", at="2023-03-15 00:00:00.500"),
        review(user_id="new"),
    )
    changes_df = compute_silver_changes(current_df, incoming_df)
    assert collect_rows(
        changes_df, "user_id", "change_type", "old_rating", "new_rating"
    ) == [
        ("edited", "update", 5.0, 1.0),
        ("new", "insert", None, 5.0),
    ]
