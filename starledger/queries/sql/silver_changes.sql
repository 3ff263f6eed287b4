SELECT
    user_id, asin,
    if(earlier.review_time IS NULL, 'insert', 'update') AS change_type,
    earlier.rating AS old_rating, later.rating AS new_rating,
    earlier.review_time AS old_review_time, later.review_time AS new_review_time,
    earlier.parent_asin AS old_parent_asin, later.parent_asin AS new_parent_asin
FROM (SELECT * FROM upsert_silver EXCEPT SELECT * FROM silver_reviews) AS later
LEFT JOIN silver_reviews AS earlier USING (user_id, asin)
