SELECT 'month' AS scope, count(*) AS review_count FROM base_reviews WHERE month = 6
UNION ALL
SELECT 'year_month', count(*) FROM base_reviews WHERE month = 6 AND year = 2014
