SELECT
    user_id, asin,
    count(*) AS submissions,
    count(DISTINCT timestamp) AS versions,
    min(review_time) AS first_review_time,
    max(review_time) AS last_review_time,
    first(rating ORDER BY timestamp, rating) AS first_rating,
    last(rating ORDER BY timestamp, rating) AS last_rating
FROM valid_reviews
GROUP BY ALL
HAVING count(*) > 1
