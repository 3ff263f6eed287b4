from starledger.operators.silver import silver_reviews
from starledger.queries.dataset import ADMISSION
from tests.shuffles import count_shuffled_rows
from tests.support import assert_same_rows, review, reviews


def test_keys_first_load_shuffles_only_reviews_with_duplicate_keys(spark):
    duplicates = [
        review(user_id="0", at="2023-11-01"),
        review(user_id="1"),
        review(user_id="2", rating=7.0),
    ]
    raw_df = reviews(spark, *(review(user_id=str(i)) for i in range(200)), *duplicates)
    silver_df = silver_reviews(raw_df, ADMISSION, keys_first=True)
    assert_same_rows(silver_df, silver_reviews(raw_df, ADMISSION))
    assert 0 < count_shuffled_rows(silver_df, "text_processed") <= 4
