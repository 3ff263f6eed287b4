SELECT
    user_id, asin,
    coalesce(list(term_index ORDER BY term_index) FILTER (term_index IS NOT NULL), []) AS term_indices,
    coalesce(list(uses ORDER BY term_index) FILTER (term_index IS NOT NULL), []) AS term_counts
FROM (
    SELECT user_id, asin, term_index, count(*)::INTEGER AS uses
    FROM term_occurrences
    LEFT JOIN fit_vocabulary USING (term)
    GROUP BY ALL
)
GROUP BY ALL
