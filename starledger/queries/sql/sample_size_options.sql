WITH polar AS (
    SELECT parent_asin, year
    FROM silver_reviews
    WHERE year <= 2023 AND rating IN (1, 2, 4, 5) AND parent_asin IS NOT NULL
),
parents AS (
    SELECT start_year, parent_asin, count(*) AS reviews, unnest([5, 10, 20, 50, 100]) AS min_reviews
    FROM polar
    JOIN (SELECT DISTINCT year AS start_year FROM polar) ON year >= start_year
    GROUP BY start_year, parent_asin
)
SELECT
    start_year, min_reviews,
    count(*) FILTER (reviews >= min_reviews) AS eligible_parents,
    sum(if(reviews >= min_reviews, reviews, 0))::BIGINT AS sample_rows,
    100 * sample_rows / 2000000 AS percent_of_target
FROM parents
GROUP BY start_year, min_reviews
