SELECT
    if(json_type(line, 'rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), line ->> 'rating', NULL)::FLOAT
        AS rating,
    line ->> 'title' AS title,
    line ->> 'text' AS text,
    if(json_type(line, 'images') = 'ARRAY', line ->> '$.images[*]', NULL) AS images,
    line ->> 'asin' AS asin,
    line ->> 'parent_asin' AS parent_asin,
    line ->> 'user_id' AS user_id,
    try_cast(if(json_type(line, 'timestamp') LIKE '%INT', line ->> 'timestamp', NULL) AS BIGINT) AS timestamp,
    if(json_type(line, 'verified_purchase') = 'BOOLEAN', line ->> 'verified_purchase', NULL)::BOOLEAN
        AS verified_purchase,
    try_cast(if(json_type(line, 'helpful_vote') LIKE '%INT', line ->> 'helpful_vote', NULL) AS INTEGER)
        AS helpful_vote
FROM (
    SELECT if(json_valid(json_line), json_line, NULL)::JSON AS line
    FROM review_lines
    WHERE regexp_matches(json_line, '\S')
)
