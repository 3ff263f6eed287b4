WITH typed AS (
    SELECT
        line ->> 'main_category' AS main_category,
        line ->> 'title' AS title,
        try_cast((line -> 'average_rating')::VARCHAR AS FLOAT) AS average_rating,
        try_cast(if(json_type(line, 'rating_number') LIKE '%INT', line ->> 'rating_number', NULL) AS INTEGER)
            AS rating_number,
        from_json(line -> 'features', '["VARCHAR"]') AS features,
        from_json(line -> 'description', '["VARCHAR"]') AS description,
        try_cast((line -> 'price')::VARCHAR AS FLOAT) AS price,
        from_json(line -> 'images', '["MAP(VARCHAR, VARCHAR)"]') AS images,
        from_json(line -> 'videos', '["MAP(VARCHAR, VARCHAR)"]') AS videos,
        line ->> 'store' AS store,
        from_json(line -> 'categories', '["VARCHAR"]') AS categories,
        from_json(line -> 'details', '"MAP(VARCHAR, VARCHAR)"') AS details,
        line ->> 'parent_asin' AS parent_asin,
        from_json(line -> 'bought_together', '["VARCHAR"]') AS bought_together
    FROM (
        SELECT if(json_valid(json_line), json_line, NULL)::JSON AS line
        FROM product_lines
        WHERE regexp_matches(json_line, '\S')
    )
)
SELECT * REPLACE (
    [list_sort([concat_ws('=', e.key, e.value) FOR e IN map_entries(m)]) FOR m IN images] AS images,
    [list_sort([concat_ws('=', e.key, e.value) FOR e IN map_entries(m)]) FOR m IN videos] AS videos,
    list_sort([concat_ws('=', e.key, e.value) FOR e IN map_entries(details)]) AS details
)
FROM typed
