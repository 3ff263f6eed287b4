WITH rechecked AS (
    SELECT
        *,
        review_time <= TIMESTAMP '2025-01-01' AND length(asin) = 10 AND helpful_vote >= 0
            AND rating BETWEEN 1 AND 5 AS passes,
        row_number() OVER (PARTITION BY user_id, asin, passes ORDER BY timestamp DESC) AS age
    FROM checked_reviews
)
SELECT
    year, month,
    count(*) FILTER (passes AND validation_error IS NOT NULL) AS released_rows,
    count(*) FILTER (passes AND age = 1) AS silver_rows,
    count(*) FILTER (NOT passes) AS quarantined_rows
FROM rechecked
GROUP BY ALL
HAVING released_rows + silver_rows + quarantined_rows > 0
