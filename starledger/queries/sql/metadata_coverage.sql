SELECT
    parent_asin,
    coalesce(reviews, 0) AS review_count,
    coalesce(copies, 0) AS catalog_rows,
    coalesce(versions, 0) AS label_versions,
    CASE WHEN copies IS NULL THEN 'no_metadata' WHEN reviews IS NULL THEN 'no_reviews' ELSE 'matched' END
        AS status
FROM (SELECT parent_asin, count(*) AS reviews FROM silver_reviews GROUP BY ALL)
FULL JOIN (
    SELECT
        parent_asin,
        count(*) AS copies,
        count(DISTINCT (parent_title, main_category, parent_category)) AS versions
    FROM catalog_labels
    GROUP BY ALL
) USING (parent_asin)
