SELECT user_id, asin, list(coalesce(lemma, form) ORDER BY position) AS terms
FROM (
    SELECT user_id, asin, unnest(tokens) AS form, generate_subscripts(tokens, 1) AS position
    FROM review_tokens
)
LEFT JOIN (SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form) USING (form)
WHERE lower(coalesce(lemma, form)) NOT IN (SELECT lower(word) FROM stop_words)
GROUP BY ALL
