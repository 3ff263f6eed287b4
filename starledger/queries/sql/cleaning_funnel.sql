WITH fates AS (
    SELECT CASE
        WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing_text'
        WHEN rating IS NULL THEN 'missing_rating'
        WHEN coalesce(trim(asin, ' '), '') = '' THEN 'missing_asin'
        WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'missing_user'
        WHEN coalesce(year(try(epoch_ms(timestamp))), 0) NOT BETWEEN 1990 AND 2025 THEN 'bad_time'
    END AS fate
    FROM raw_reviews
    UNION ALL
    SELECT validation_error FROM quarantine_reviews
    UNION ALL
    SELECT if(row_number() OVER (PARTITION BY user_id, asin) = 1, 'kept', 'superseded')
    FROM valid_reviews
)
SELECT fate, count(*) AS row_count, count(*) / (SELECT count(*) FROM raw_reviews) AS share
FROM fates
WHERE fate IS NOT NULL
GROUP BY fate
