SELECT
    table_name, partition_value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
    count(*) / avg(count(*)) OVER (PARTITION BY table_name) AS skew_ratio
FROM (
    SELECT 'base_reviews' AS table_name, left(date_str, 7) AS partition_value FROM base_reviews
    UNION ALL SELECT 'product_monthly', year::VARCHAR FROM product_monthly
    UNION ALL SELECT 'product_summary', coalesce(first_letter_parent_asin, '[none]') FROM product_summary
)
GROUP BY table_name, partition_value
