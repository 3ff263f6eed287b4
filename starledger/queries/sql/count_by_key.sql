SELECT 'QZ7KVZHABS' AS asin, count(*) AS review_count FROM base_reviews WHERE asin = 'QZ7KVZHABS'
