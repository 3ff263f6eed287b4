SELECT
    *,
    CASE
        WHEN review_time > TIMESTAMP '2024-01-01' THEN 'Future Timestamp'
        WHEN length(asin) <> 10 THEN 'Invalid ASIN Length'
        WHEN helpful_vote < 0 THEN 'Negative Helpful Vote'
        WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'Invalid Rating'
    END AS validation_error
FROM clean_reviews
