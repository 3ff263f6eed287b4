WITH odds AS (
    SELECT
        user_id, asin,
        (
            SELECT exp(bias + list_dot_product(weights, embedding))
            FROM sentiment_weights WHERE sentiment = 'positive'
        ) AS up,
        (
            SELECT exp(bias + list_dot_product(weights, embedding))
            FROM sentiment_weights WHERE sentiment = 'negative'
        ) AS down
    FROM embed_text
)
SELECT
    user_id, asin,
    up / (up + down) AS positive_probability,
    CASE
        WHEN up / (up + down) >= 0.6 THEN 'positive'
        WHEN down / (up + down) >= 0.6 THEN 'negative'
        ELSE 'neutral'
    END AS sentiment_label,
    if(sentiment_label = 'neutral', 0, greatest(up, down) / (up + down)) AS sentiment_score
FROM odds
