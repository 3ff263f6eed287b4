from datetime import UTC, datetime

from pyspark.sql import functions as F

from starledger.operators.cleaning import clean_reviews, parse_review_time
from starledger.operators.validation import Admission, split_valid, validate_reviews
from starledger.queries.dataset import ADMISSION
from tests.support import iso_to_millis, review, reviews, collect_rows, collect_values


def test_drops_reviews_missing_required_fields(spark):
    invalid_records = [review(rating=None)]
    invalid_records += [
        review(**{field: value})
        for field in ("text", "asin", "user_id")
        for value in (None, "", "  ")
    ]
    valid_records = [
        review(text="\t"),
        review(text="\xa0"),
        review(text="no parent", parent_asin=None),
    ]
    cleaned_df = clean_reviews(reviews(spark, *invalid_records, *valid_records))
    assert collect_rows(cleaned_df, "text") == [("\t",), ("no parent",), ("\xa0",)]


def test_trims_fields_and_fills_defaults(spark):
    raw_df = reviews(
        spark,
        review(
            user_id=" a ",
            title=None,
            helpful_vote=None,
            images=None,
            verified_purchase=None,
        ),
        review(user_id="b", title="  ", helpful_vote=2, images=["x"]),
    )
    assert collect_rows(
        clean_reviews(raw_df),
        "user_id",
        "title",
        "helpful_vote",
        "images",
        "verified_purchase",
    ) == [
        ("a", "[no title]", 0, [], None),
        ("b", "", 2, ["x"], True),
    ]


def test_truncates_review_time_to_seconds_in_utc(spark):
    cleaned_df = clean_reviews(reviews(spark, review(timestamp=1_700_000_000_999)))
    assert collect_rows(
        cleaned_df, "review_time", "year", "month", "day", "date_str"
    ) == [(datetime(2023, 11, 14, 22, 13, 20), 2023, 11, 14, "2023-11-14")]


def test_drops_out_of_range_timestamps_without_raising(spark):
    start_ms = iso_to_millis("1990-01-01")
    end_ms = iso_to_millis("2026-01-01")
    timestamps = [
        None,
        0,
        -1500,
        2**63 - 1,
        -(2**63),
        start_ms - 1,
        start_ms,
        end_ms - 1,
        end_ms,
    ]
    raw_df = reviews(spark, *(review(timestamp=timestamp) for timestamp in timestamps))
    assert collect_rows(clean_reviews(raw_df, last_year=2025), "timestamp") == [
        (start_ms,),
        (end_ms - 1,),
    ]
    assert clean_reviews(raw_df, last_year=2026).count() == 3
    assert parse_review_time(raw_df).filter("review_time IS NULL").count() == 3


def test_validation_error_reports_last_failed_rule(spark):
    cases = [
        ({"rating": 4.5}, None),
        ({"at": "2024-01-01 00:00:00.999"}, None),
        ({"asin": " 📚" + "A" * 9}, None),
        ({"rating": 0.5}, "Invalid Rating"),
        ({"rating": float("nan")}, "Invalid Rating"),
        ({"rating": 6.0, "helpful_vote": -1}, "Negative Helpful Vote"),
        ({"rating": 6.0, "asin": "SHORT"}, "Invalid ASIN Length"),
        ({"asin": "SHORT", "at": "2024-01-01 00:00:01"}, "Future Timestamp"),
    ]
    raw_df = reviews(
        spark,
        *(
            review(user_id=str(i), **overrides)
            for i, (overrides, _) in enumerate(cases)
        ),
    )
    validated_df = ADMISSION.check(raw_df)
    assert collect_values(validated_df, "validation_error") == [
        error for _, error in cases
    ]
    valid_df, rejected_df = split_valid(validated_df)
    assert (valid_df.count(), rejected_df.count()) == (3, 5)
    assert "validation_error" not in valid_df.columns


def test_validation_accepts_custom_rules(spark):
    cleaned_df = clean_reviews(
        reviews(spark, review(verified_purchase=False), review(verified_purchase=None))
    )
    validated_df = validate_reviews(
        cleaned_df, ADMISSION.as_of, {"Unverified": ~F.col("verified_purchase")}
    )
    assert collect_rows(validated_df, "validation_error") == [(None,), ("Unverified",)]


def test_validation_uses_current_time_when_as_of_is_none(spark):
    validated_df = Admission(as_of=None, last_year=3000).check(
        reviews(spark, review(), review(at="2999-01-01"))
    )
    assert collect_values(validated_df, "validation_error", order_by="year") == [
        None,
        "Future Timestamp",
    ]


def test_default_year_range_uses_later_of_current_date_and_as_of(spark, caplog):
    today = datetime.now(UTC).date()
    raw_df = reviews(
        spark,
        review(at=str(today)),
        *(review(at=f"{today.year + offset}-06-01") for offset in (1, 2)),
    )
    assert collect_rows(Admission(as_of=None).valid(raw_df), "year") == [(today.year,)]
    assert (
        Admission(datetime(2020, 1, 1)).check(raw_df).count()
        == Admission(None).check(raw_df).count()
        == 2
    )
    assert Admission(datetime(today.year + 1, 1, 1)).check(raw_df).count() == 3
    Admission(as_of=None).log_dropped(raw_df)
    assert "dropping 1 reviews" in caplog.text
