SELECT
    date_str,
    coalesce(main_category, '[Unknown Main Category]') AS main_category,
    count(*) AS submissions,
    avg(rating) AS avg_rating,
    count(*) FILTER (epoch_us(first_arrival) > epoch_us(review_time + INTERVAL 24 HOUR)) AS late_submissions
FROM (
    SELECT
        user_id, asin, parent_asin, timestamp, rating, review_time, date_str,
        min(arrived_at) AS first_arrival
    FROM valid_feed
    GROUP BY ALL
)
LEFT JOIN prepare_metadata USING (parent_asin)
GROUP BY ALL
