SELECT * FROM raw_reviews
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, batch_no, arrived_at) FROM review_feed
