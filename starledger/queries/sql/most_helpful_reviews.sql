SELECT
    parent_asin,
    row_number() OVER (
        PARTITION BY parent_asin ORDER BY helpful_vote DESC, review_time DESC, user_id, asin
    )::INTEGER AS place,
    parent_title, user_id, asin, review_time, rating, helpful_vote,
    helpful_vote / sum(helpful_vote) OVER (PARTITION BY parent_asin) AS vote_share,
    text_processed
FROM base_reviews
WHERE parent_asin IS NOT NULL AND helpful_vote > 0
QUALIFY place <= 3
