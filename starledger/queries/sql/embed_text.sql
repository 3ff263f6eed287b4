WITH known AS (
    SELECT user_id, asin, list(embedding::DOUBLE[]) AS vectors
    FROM (SELECT user_id, asin, unnest(tokens) AS word FROM review_tokens)
    JOIN encoder_words USING (word)
    GROUP BY ALL
),
summed AS (
    SELECT
        user_id, asin,
        coalesce(len(vectors), 0)::INTEGER AS known_tokens,
        [coalesce(list_sum([vector[axis] FOR vector IN vectors]), 0) FOR axis IN range(1, 17)] AS total
    FROM review_tokens
    LEFT JOIN known USING (user_id, asin)
)
SELECT
    user_id, asin, known_tokens,
    [if(x = 0, 0, x / sqrt(list_dot_product(total, total))) FOR x IN total] AS embedding
FROM summed
