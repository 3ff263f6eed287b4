WITH lines AS (
    SELECT
        'reviews' AS dataset, json_line,
        (SELECT list(column_name) FROM (DESCRIBE SELECT * FROM raw_reviews)) AS known
    FROM review_lines
    UNION ALL
    SELECT 'products', json_line, (SELECT list(column_name) FROM (DESCRIBE SELECT * FROM raw_products))
    FROM product_lines
)
SELECT
    dataset,
    member.key AS member_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS line_count,
    list_contains(known, member.key) AS in_schema
FROM lines, json_each(if(json_valid(json_line) AND trim(json_line) LIKE '{%', json_line, '{}')) AS member
GROUP BY ALL
