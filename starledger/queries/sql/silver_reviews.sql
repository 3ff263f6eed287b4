SELECT
    rating, lower(title) AS title_processed, lower(text) AS text_processed, images, asin,
    parent_asin, user_id, verified_purchase, helpful_vote, review_time, year, month, day, date_str
FROM valid_reviews
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, asin
    ORDER BY timestamp DESC, rating DESC, helpful_vote DESC, text_processed DESC, title_processed DESC,
        parent_asin DESC NULLS LAST, verified_purchase DESC NULLS LAST,
        [coalesce('+' || image, '') FOR image IN images] DESC
)
