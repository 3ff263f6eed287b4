SELECT
    parent_asin, asin, user_id, review_time, year, month, date_str, rating, helpful_vote,
    verified_purchase, text_processed,
    coalesce(parent_title, '[Unknown Parent Title]') AS parent_title,
    coalesce(main_category, '[Unknown Main Category]') AS main_category,
    coalesce(parent_category, '[Unknown Parent Category]') AS parent_category,
    images
FROM silver_reviews
LEFT JOIN prepare_metadata USING (parent_asin)
