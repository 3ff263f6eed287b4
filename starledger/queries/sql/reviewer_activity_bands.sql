SELECT
    CASE
        WHEN written >= 100 THEN '100+'
        WHEN written >= 20 THEN '20-99'
        WHEN written >= 5 THEN '5-19'
        WHEN written >= 2 THEN '2-4'
        ELSE '1'
    END AS band,
    count(DISTINCT user_id) AS reviewers,
    count(*) AS total_reviews,
    sum(helpful_vote)::BIGINT AS total_helpful_votes,
    avg(rating) AS avg_rating,
    count(*) / sum(count(*)) OVER () AS review_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS written FROM silver_reviews)
GROUP BY band
