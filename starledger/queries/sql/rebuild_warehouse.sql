-- with read_reviews in place of raw_reviews
-- with read_metadata in place of raw_products
SELECT
    'processed' AS zone, 'silver_reviews' AS table_name, count(*) AS row_count,
    count(DISTINCT (year, month)) AS partition_count
FROM silver_reviews
UNION ALL
SELECT 'processed', 'quarantine_reviews', count(*), count(DISTINCT (year, month, validation_error))
FROM quarantine_reviews
UNION ALL
SELECT 'curated', 'base_reviews', count(*), count(DISTINCT (year, month)) FROM base_reviews
UNION ALL
SELECT 'curated', 'product_monthly', count(*), count(DISTINCT year) FROM product_monthly
UNION ALL
SELECT 'curated', 'parent_summary', count(*), 0 FROM parent_summary
UNION ALL
SELECT 'curated', 'product_summary', count(*), count(DISTINCT coalesce(first_letter_parent_asin, ''))
FROM product_summary
UNION ALL
SELECT 'curated', 'monthly_stats', count(*), 0 FROM monthly_stats
UNION ALL
SELECT 'curated', 'enriched_reviews', count(*), count(DISTINCT (year, month))
FROM labelled_sample HAVING count(*) > 0
UNION ALL
SELECT 'curated', 'monthly_sentiment', count(*), count(DISTINCT year)
FROM monthly_sentiment HAVING count(*) > 0
