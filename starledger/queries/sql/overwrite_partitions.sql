SELECT overwrite_mode, year, month, count(*) AS row_count, sum(helpful_vote)::BIGINT AS total_helpful_votes
FROM (
    SELECT unnest(['static', 'dynamic']) AS overwrite_mode, * FROM stream_silver
    UNION ALL
    SELECT 'dynamic', * FROM silver_reviews ANTI JOIN stream_silver USING (year, month)
)
GROUP BY ALL
