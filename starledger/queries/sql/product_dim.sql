SELECT
    asin, parent_asin, min(review_time) AS first_review_time, max(review_time) AS last_review_time,
    avg(rating) AS avg_rating, count(*) AS total_reviews,
    sum(helpful_vote)::BIGINT AS total_helpful_votes_received
FROM silver_reviews
GROUP BY ALL
