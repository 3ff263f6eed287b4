SELECT DISTINCT
    parent_asin, year, month,
    count(*) OVER this_month AS month_reviews,
    avg(rating) OVER this_month AS month_avg_rating,
    count(*) OVER so_far AS cumulative_reviews,
    avg(rating) OVER so_far AS cumulative_avg_rating
FROM silver_reviews
WHERE parent_asin IS NOT NULL
WINDOW
    this_month AS (PARTITION BY parent_asin, year, month),
    so_far AS (PARTITION BY parent_asin ORDER BY year, month)
