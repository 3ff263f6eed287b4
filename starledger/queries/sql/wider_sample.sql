SELECT *, count(*) OVER (PARTITION BY year, month, sentiment_label) AS summary_count
FROM (
    SELECT
        user_id, asin, parent_asin, year, month, rating,
        if(sentiment_score >= 0.7, sentiment_label, 'neutral') AS sentiment_label,
        if(sentiment_score >= 0.7, sentiment_score, 0) AS sentiment_score
    FROM (
        SELECT *
        FROM base_reviews
        WHERE year BETWEEN 2019 AND 2022 AND parent_asin IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY parent_asin) >= 10
    )
    JOIN label_sentiment USING (user_id, asin)
    SEMI JOIN review_terms USING (user_id, asin)
)
