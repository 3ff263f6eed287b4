SELECT
    parent_asin, parent_title,
    count(*) FILTER (sentiment_label = 'positive') AS positive_reviews,
    count(*) FILTER (sentiment_label = 'negative') AS negative_reviews,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral_reviews,
    (positive_reviews - negative_reviews) / count(*) AS net_sentiment,
    avg(rating) AS avg_rating,
    count(*) FILTER (
        sentiment_label = 'negative' AND rating >= 4 OR sentiment_label = 'positive' AND rating <= 2
    ) AS contradicting_reviews
FROM base_reviews
JOIN label_sentiment USING (user_id, asin)
GROUP BY parent_asin, parent_title
