WITH RECURSIVE fitted AS (
    SELECT 0 AS step, user_id, parent_asin, rating, avg(rating) OVER () AS mean, 0::DOUBLE AS shift
    FROM silver_reviews
    WHERE parent_asin IS NOT NULL
    UNION ALL
    -- Odd steps fit the parents' offsets, even steps the users'.
    SELECT
        step + 1, user_id, parent_asin, rating, mean,
        sum(rating - mean - shift) OVER side / (count(*) OVER side + 5)
    FROM fitted
    WHERE step < 19
    WINDOW side AS (PARTITION BY if(step % 2 = 0, parent_asin, user_id))
)
SELECT parent_asin, count(*) AS total_reviews, avg(rating) AS avg_rating, max(mean + shift) AS adjusted_rating
FROM fitted
WHERE step = 19
GROUP BY ALL
