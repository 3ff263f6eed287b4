WITH eligible AS (
    SELECT user_id, asin, parent_asin
    FROM review_terms
    JOIN silver_reviews USING (user_id, asin)
    WHERE parent_asin IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY parent_asin) >= 20
),
scored AS (
    SELECT
        parent_asin, term,
        count(*) AS occurrences,
        count(*) * ln(((SELECT count(*) FROM review_terms) + 1) / (review_count + 1)) AS score
    FROM eligible
    JOIN term_occurrences USING (user_id, asin)
    JOIN fit_vocabulary USING (term)
    GROUP BY parent_asin, term, review_count
)
SELECT
    parent_asin, row_number() OVER (PARTITION BY parent_asin ORDER BY score DESC, term)::INTEGER AS place,
    term, occurrences, score
FROM scored
QUALIFY place <= 7
