SELECT 'reviews' AS dataset, json_line FROM review_lines WHERE json_line <> ''
UNION ALL
SELECT 'products', json_line FROM product_lines WHERE json_line <> ''
