SELECT feed_id, user_id, asin, review_time, sentiment_label, sentiment_score
FROM valid_feed
JOIN feed_labels USING (feed_id)
