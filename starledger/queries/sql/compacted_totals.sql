-- with review_feed in place of raw_reviews
SELECT year, month, count(*) AS row_count, sum(helpful_vote)::BIGINT AS total_helpful_votes
FROM valid_reviews
GROUP BY ALL
