-- with feed_texts in place of silver_reviews
SELECT user_id AS feed_id, sentiment_label, sentiment_score FROM label_sentiment
