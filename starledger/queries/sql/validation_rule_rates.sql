SELECT
    year, month,
    count(*) AS clean_rows,
    count(*) FILTER (isnan(rating) OR rating < 1 OR rating > 5) AS invalid_rating,
    count(*) FILTER (helpful_vote < 0) AS negative_vote,
    count(*) FILTER (length(asin) <> 10) AS invalid_asin_length,
    count(*) FILTER (review_time > TIMESTAMP '2024-01-01') AS future_timestamp,
    count(validation_error) AS rejected_rows,
    count(validation_error) / count(*) AS reject_rate
FROM checked_reviews
GROUP BY ALL
