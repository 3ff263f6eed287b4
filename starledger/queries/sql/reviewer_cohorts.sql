WITH users AS (
    SELECT user_id, min(year) AS cohort_year, count(*) OVER (PARTITION BY min(year)) AS cohort_size
    FROM silver_reviews
    GROUP BY user_id
)
SELECT
    cohort_year, year, count(DISTINCT user_id) AS active_reviewers, count(*) AS total_reviews,
    cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM silver_reviews
JOIN users USING (user_id)
GROUP BY cohort_year, year, cohort_size
