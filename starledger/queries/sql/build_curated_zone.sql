-- with read_metadata in place of raw_products
SELECT * FROM curated_totals
