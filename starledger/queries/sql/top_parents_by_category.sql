SELECT
    main_category, parent_category,
    row_number() OVER (
        PARTITION BY main_category, parent_category
        ORDER BY avg_rating DESC, total_reviews DESC, parent_asin
    )::INTEGER AS place,
    parent_asin, parent_title, avg_rating, total_reviews
FROM parent_summary
WHERE parent_asin IS NOT NULL AND total_reviews >= 20
QUALIFY place <= 10
