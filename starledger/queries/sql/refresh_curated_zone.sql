-- with dump_and_feed in place of raw_reviews
SELECT * FROM curated_totals
