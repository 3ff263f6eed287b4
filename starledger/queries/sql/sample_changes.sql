SELECT
    user_id, asin, later.parent_asin, later.year, later.month, later.rating,
    later.sentiment_label, later.sentiment_score,
    CASE
        WHEN earlier.year IS NULL THEN 'insert'
        WHEN (
            later.parent_asin, later.rating, later.text_processed, later.images,
            later.review_time, later.helpful_vote, later.verified_purchase
        ) IS DISTINCT FROM (
            earlier.parent_asin, earlier.rating, earlier.text_processed, earlier.images,
            earlier.review_time, earlier.helpful_vote, earlier.verified_purchase
        ) THEN 'update'
        ELSE 'unchanged'
    END AS change_type,
    count(*) OVER (PARTITION BY later.year, later.month, later.sentiment_label) AS summary_count
FROM refreshed_sample AS later
LEFT JOIN labelled_sample AS earlier USING (user_id, asin)
