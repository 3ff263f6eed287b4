SELECT
    row_number() OVER (ORDER BY review_time DESC, user_id, asin)::INTEGER AS row_no,
    user_id, asin, parent_asin, parent_title, review_time, rating, left(text_processed, 80) AS excerpt
FROM base_reviews
QUALIFY row_no <= 20
