SELECT
    trim(parent_asin, ' ') AS parent_asin,
    coalesce(trim(title, ' '), '[Unknown Parent Title]') AS parent_title,
    coalesce(trim(main_category, ' '), '[Unknown Main Category]') AS main_category,
    coalesce(trim(categories[-1], ' '), '[Unknown Parent Category]') AS parent_category
FROM raw_products
WHERE trim(parent_asin, ' ') <> ''
