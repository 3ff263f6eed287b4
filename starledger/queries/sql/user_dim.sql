SELECT
    user_id, min(review_time) AS first_review_time, max(review_time) AS last_review_time,
    count(*) AS total_reviews_written, avg(rating) AS avg_rating_given,
    sum(helpful_vote)::BIGINT AS total_helpful_votes_on_written_reviews
FROM silver_reviews
GROUP BY ALL
