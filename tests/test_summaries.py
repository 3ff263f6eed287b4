from starledger.operators import (
    audits,
    category_reports,
    review_reports,
    summaries,
    user_reports,
)
from starledger.session import create_local_df
from tests.support import base, product, products, review, collect_rows, silver


def test_fractional_rating_is_included_in_average_but_not_distribution(spark):
    reviews_df = base(
        spark,
        review(user_id="a", rating=4.5, verified_purchase=None, helpful_vote=2**31 - 1),
        review(user_id="b", rating=5.0, asin="VARIANT002", helpful_vote=1),
    )
    row = summaries.parent_summary(reviews_df).first()
    assert (row.num_variants, row.total_reviews, row.avg_rating) == (2, 2, 4.75)
    assert (row.total_verified_reviews, row.total_helpful_votes) == (1, 2**31)
    assert row.rating_distribution == {1.0: 0, 2.0: 0, 3.0: 0, 4.0: 0, 5.0: 1}


def test_monthly_average_is_weighted_by_review_count(spark):
    five_star_reviews = [review(user_id=user, asin="VARIANT002") for user in "abc"]
    monthly_df = summaries.product_monthly(
        silver(spark, review(rating=1.0), *five_star_reviews)
    )
    assert collect_rows(summaries.monthly_stats(monthly_df)) == [(2023, 3, 4, 4.0, 0)]


def test_null_and_empty_parent_asins_are_separate_groups_with_null_first_letter(spark):
    reviews_df = base(
        spark,
        *(
            review(user_id=str(i), parent_asin=p)
            for i, p in enumerate([None, "", "7up"])
        )
    )
    summary_df = summaries.product_summary(reviews_df)
    assert collect_rows(summary_df, "parent_asin", "first_letter_parent_asin") == [
        (None, None),
        ("", None),
        ("7up", "7"),
    ]


def test_reconciliation_accounts_for_null_parent_and_reports_mismatch(spark):
    reviews_df = base(spark, review(user_id="a"), review(user_id="b", parent_asin=None))
    parents_df = summaries.parent_summary(reviews_df)
    empty_df = reviews_df.limit(0)
    assert collect_rows(audits.reconcile_parents(reviews_df, parents_df)) == [
        ("parents", 1, 2, 1, True)
    ]
    assert collect_rows(audits.reconcile_rows(reviews_df, reviews_df.limit(1))) == [
        ("rows", 2, 1, 0, False)
    ]
    assert collect_rows(audits.reconcile_months(empty_df, empty_df)) == [
        ("months", 0, 0, 0, True)
    ]


def test_counts_are_zero_when_no_rows_match(spark):
    reviews_df = base(spark, review())
    assert collect_rows(audits.count_by_key(reviews_df, "variant001")) == [
        ("variant001", 0)
    ]
    assert collect_rows(audits.count_by_partition(reviews_df, 3, 2014)) == [(0,)]


def test_category_product_count_threshold_is_exclusive(spark):
    records = [
        product(main_category=str(size), parent_asin=str(i))
        for size in (50, 51)
        for i in range(size)
    ]
    assert collect_rows(
        category_reports.category_product_counts(products(spark, *records * 2))
    ) == [("51", 51)]


def test_rollup_counts_distinct_users_at_each_level(spark):
    reviews_df = base(spark, review(at="2022-01-01"), review(asin="VARIANT002"))
    rollup_df = category_reports.category_rollup(reviews_df)
    assert collect_rows(
        rollup_df, "depth", "total_reviews", "reviewers", "parents"
    ) == [
        *((depth, 2, 1, 1) for depth in (0, 1, 2)),
        *[(3, 1, 1, 1)] * 2,
    ]


def test_monthly_trend_windows_account_for_missing_months(spark):
    ratings_by_date = {"2022-01-10": 1.0, "2022-12-10": 3.0, "2023-01-10": 5.0}
    reviews_df = silver(
        spark,
        *(
            review(user_id=day, at=day, rating=rating)
            for day, rating in ratings_by_date.items()
        )
    )
    assert collect_rows(review_reports.monthly_trend(reviews_df)) == [
        (2022, 1, 1, 0, 0, 1.0, 1),
        (2022, 12, 1, 0, 0, 2.0, 2),
        (2023, 1, 1, 1, 1, 4.0, 3),
    ]


def test_vote_share_denominator_includes_reviews_outside_top_n(spark):
    reviews_df = base(
        spark, *(review(user_id=str(votes), helpful_vote=votes) for votes in range(5))
    )
    top_reviews_df = review_reports.most_helpful_reviews(reviews_df)
    assert collect_rows(top_reviews_df, "place", "vote_share") == [
        (1, 0.4),
        (2, 0.3),
        (3, 0.2),
    ]


def test_activity_band_bounds_are_inclusive(spark):
    users_df = create_local_df(
        spark,
        [(review_count, 4.0, 0) for review_count in (1, 2, 4, 5, 19, 20, 99, 100)],
        "total_reviews_written bigint, avg_rating_given double, "
        "total_helpful_votes_on_written_reviews bigint",
    )
    reviewers_by_band = dict(
        collect_rows(
            user_reports.reviewer_activity_bands(users_df), "band", "reviewers"
        )
    )
    assert reviewers_by_band == {"1": 1, "2-4": 2, "5-19": 2, "20-99": 2, "100+": 1}
