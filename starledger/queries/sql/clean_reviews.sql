SELECT
    *,
    year(review_time)::INTEGER AS year,
    month(review_time)::INTEGER AS month,
    day(review_time)::INTEGER AS day,
    strftime(review_time, '%Y-%m-%d') AS date_str
FROM (
    SELECT
        * REPLACE (
            coalesce(trim(title, ' '), '[no title]') AS title,
            trim(text, ' ') AS text,
            coalesce(images, []) AS images,
            trim(asin, ' ') AS asin,
            trim(parent_asin, ' ') AS parent_asin,
            trim(user_id, ' ') AS user_id,
            coalesce(helpful_vote, 0) AS helpful_vote
        ),
        try(epoch_ms(timestamp // 1000 * 1000)) AS review_time
    FROM raw_reviews
)
WHERE rating IS NOT NULL AND text <> '' AND asin <> '' AND user_id <> ''
    AND year(review_time) BETWEEN 1990 AND 2025
