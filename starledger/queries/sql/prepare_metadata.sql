SELECT *
FROM catalog_labels
QUALIFY 1 = row_number() OVER (
    PARTITION BY parent_asin ORDER BY parent_title, main_category, parent_category
)
