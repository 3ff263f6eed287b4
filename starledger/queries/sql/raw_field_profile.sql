WITH records AS (
    SELECT 'raw_reviews' AS table_name, to_json(record) AS record FROM raw_reviews AS record
    UNION ALL
    SELECT 'raw_products', to_json(record) FROM raw_products AS record
),
cells AS (
    SELECT
        table_name,
        cell.key AS column_name,
        cell.type,
        if(cell.type = 'VARCHAR', cell.value ->> '$', NULL) AS text,
        CASE cell.type
            WHEN 'VARCHAR' THEN length(cell.value ->> '$')
            WHEN 'ARRAY' THEN json_array_length(cell.value)
            WHEN 'OBJECT' THEN len(json_keys(cell.value))
        END AS size
    FROM records, json_each(record) AS cell
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(*) FILTER (type = 'NULL') AS null_count,
    count(*) FILTER (size = 0 OR trim(text, ' ') = '') AS blank_count,
    count(*) FILTER (trim(text, ' ') NOT IN ('', text)) AS padded_count,
    max(size)::INTEGER AS max_length
FROM cells
GROUP BY ALL
