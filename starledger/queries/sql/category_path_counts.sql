SELECT
    main_category,
    if(categories IS NULL, NULL, coalesce(array_to_string(categories, ' > '), '')) AS cat_path,
    count(*) AS path_count
FROM raw_products
GROUP BY ALL
HAVING path_count > 1
ORDER BY main_category NULLS FIRST, path_count DESC
