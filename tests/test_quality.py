from starledger.operators import quality
from starledger.queries.dataset import ADMISSION
from starledger.session import create_local_df
from tests.support import product, products, review, reviews, collect_rows, silver


def test_cleaning_funnel_assigns_first_matching_outcome(spark):
    raw_df = reviews(
        spark,
        {},
        review(rating=None, asin=None),
        review(asin=" ", user_id=None),
        review(user_id="", timestamp=None),
        review(timestamp=9 * 10**18, rating=9.0),
        review(rating=9.0),
        *[review()] * 3,
        review(user_id=" ann"),
    )
    assert collect_rows(quality.cleaning_funnel(raw_df, ADMISSION)) == [
        *(
            (outcome, 1, 0.1)
            for outcome in ("Invalid Rating", "bad_time", "kept", "missing_asin")
        ),
        *(
            (outcome, 1, 0.1)
            for outcome in ("missing_rating", "missing_text", "missing_user")
        ),
        ("superseded", 3, 0.3),
    ]


def test_field_profile_distinguishes_null_blank_and_padded_values(spark):
    rows = [
        (None, None, None),
        ("  ", [], float("nan")),
        (" 📚", [None], 1.0),
        ("\t", ["a", "b", "c"], 2.0),
    ]
    df = create_local_df(spark, rows, "text string, images array<string>, rating float")
    assert collect_rows(quality.raw_field_profile(df)) == [
        ("images", 4, 1, 1, 0, 3),
        ("rating", 4, 1, 0, 0, None),
        ("text", 4, 1, 1, 1, 2),
    ]


def test_schema_drift_uses_last_value_of_each_top_level_field(spark):
    # Synthetic JSON lines, some deliberately malformed.
    lines = [
        '{"rating": "5", "rating": 5}',
        '{ "r\\u0061ting" : "5" , "Rating" : null }',
        '{"text": "true", "nested": {"a": 1, "a": [2]}, "": [], "flag": false}',
        '{"text": "a \\"quoted\\" $1 ' + "long \\n" * 20_000 + '\\\\", "rating": -1e3}',
        '{"rating": 5',
        '[{"rating": 5}]',
    ]
    drift_df = quality.json_field_drift(
        create_local_df(spark, zip(lines), "value string"), ["rating", "text"]
    )
    assert collect_rows(drift_df) == [
        ("", "array", 1, False),
        ("Rating", "null", 1, False),
        ("flag", "boolean", 1, False),
        ("nested", "object", 1, False),
        ("rating", "number", 2, True),
        ("rating", "string", 1, True),
        ("text", "string", 2, True),
    ]


def test_edit_history_counts_submissions_and_versions(spark):
    edits = [review(rating=rating, at="2023-05-01") for rating in (1.0, 3.0)]
    raw_df = reviews(
        spark, review(), review(), review(rating=4.0), *edits, review(user_id="once")
    )
    history_df = quality.review_edit_history(ADMISSION.valid(raw_df))
    assert collect_rows(
        history_df, "submissions", "versions", "first_rating", "last_rating"
    ) == [(5, 2, 4.0, 3.0)]


def test_metadata_coverage_reports_unmatched_reviews_and_products(spark):
    reviews_df = silver(spark, review(), review(user_id="bob", parent_asin=None))
    catalog_df = products(
        spark,
        product(),
        product(),
        product(title="Other"),
        product(parent_asin="UNREAD"),
    )
    assert collect_rows(quality.metadata_coverage(reviews_df, catalog_df)) == [
        (None, 1, 0, 0, "no_metadata"),
        ("PARENT0001", 1, 3, 2, "matched"),
        ("UNREAD", 0, 1, 1, "no_reviews"),
    ]
