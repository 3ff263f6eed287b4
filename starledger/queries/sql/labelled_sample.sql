SELECT * EXCLUDE (positive_probability)
FROM purposeful_sample
JOIN label_sentiment USING (user_id, asin)
SEMI JOIN review_terms USING (user_id, asin)
