-- with read_reviews in place of raw_reviews
SELECT
    year, month, coalesce(validation_error, 'valid') AS outcome,
    count(*) AS row_count, sum(helpful_vote)::BIGINT AS total_helpful_votes
FROM checked_reviews
GROUP BY ALL
