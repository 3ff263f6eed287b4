SELECT main_category, count(DISTINCT parent_asin) AS product_count
FROM raw_products
GROUP BY ALL
HAVING product_count > 50
ORDER BY product_count DESC
