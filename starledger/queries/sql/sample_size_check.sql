SELECT
    2023 AS start_year,
    2023 AS end_year,
    count(*) AS record_count,
    100 * count(*) / 2000000 AS percent_of_target,
    CASE WHEN count(*) < 1500000 THEN 'too_small' WHEN count(*) > 2500000 THEN 'too_large' ELSE 'close' END
        AS verdict
FROM base_reviews
WHERE year = 2023
