SELECT
    table_name,
    count(*) AS row_count,
    sum(reviews)::BIGINT AS total_reviews,
    sum(votes)::BIGINT AS total_helpful_votes,
    sum(rating * reviews) / sum(reviews) AS avg_rating,
    sum((parent_title = '[Unknown Parent Title]')::INTEGER)::BIGINT AS untitled_rows
FROM (
    SELECT 'base_reviews' AS table_name, 1 AS reviews, helpful_vote AS votes, rating, parent_title
    FROM base_reviews
    UNION ALL SELECT 'product_monthly', total_reviews, total_helpful_votes, avg_rating, NULL
    FROM product_monthly
    UNION ALL SELECT 'parent_summary', total_reviews, total_helpful_votes, avg_rating, parent_title
    FROM parent_summary
    UNION ALL SELECT 'product_summary', total_reviews, total_helpful_votes, avg_rating, parent_title
    FROM product_summary
    UNION ALL SELECT 'monthly_stats', total_reviews, total_helpful_votes, avg_rating, NULL
    FROM monthly_stats
)
GROUP BY ALL
