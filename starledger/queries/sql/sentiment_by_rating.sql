SELECT
    floor(rating)::INTEGER AS stars,
    sentiment_label,
    count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY stars) AS share_of_stars,
    avg(sentiment_score) AS avg_score
FROM silver_reviews
JOIN label_sentiment USING (user_id, asin)
GROUP BY stars, sentiment_label
