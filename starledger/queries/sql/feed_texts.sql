-- Each valid feed row as a review of its own, with its feed_id as the key.
SELECT feed_id AS user_id, feed_id AS asin, lower(text) AS text_processed FROM valid_feed
