-- with review_feed in place of raw_reviews
SELECT * FROM review_terms
