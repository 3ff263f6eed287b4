-- with read_reviews in place of raw_reviews
SELECT
    user_id, asin, parent_asin, rating, title_processed AS title, text_processed AS text,
    verified_purchase, helpful_vote, review_time, year, month, NULL AS validation_error
FROM silver_reviews
UNION ALL
SELECT
    user_id, asin, parent_asin, rating, title, text,
    verified_purchase, helpful_vote, review_time, year, month, validation_error
FROM quarantine_reviews
