SELECT
    main_category, sentiment_label,
    row_number() OVER (
        PARTITION BY main_category, sentiment_label ORDER BY review_count DESC, term
    )::INTEGER AS place,
    term, review_count
FROM (
    SELECT main_category, sentiment_label, term, count(DISTINCT (user_id, asin)) AS review_count
    FROM base_reviews
    JOIN label_sentiment USING (user_id, asin)
    JOIN term_occurrences USING (user_id, asin)
    GROUP BY ALL
)
QUALIFY place <= 20
