SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_index, *
FROM (
    SELECT term, count(*) AS term_count, count(DISTINCT (user_id, asin)) AS review_count
    FROM term_occurrences
    GROUP BY term
)
WHERE review_count >= 5
QUALIFY term_index < 10000
