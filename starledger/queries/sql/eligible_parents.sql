SELECT parent_asin, count(*) AS review_count FROM purposeful_sample GROUP BY ALL
