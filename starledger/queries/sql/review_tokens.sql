SELECT user_id, asin, [word FOR word IN words IF word <> ''] AS tokens, len(tokens)::INTEGER AS token_count
FROM (
    SELECT
        user_id, asin,
        [
            regexp_replace(piece, '[^a-z0-9_]', '', 'g')
            FOR piece IN regexp_split_to_array(text_processed, '[ \t\n\v\f\r]')
        ] AS words
    FROM silver_reviews
)
