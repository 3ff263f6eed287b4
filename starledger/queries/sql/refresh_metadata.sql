WITH merged AS (
    SELECT * FROM crawled_labels
    UNION ALL
    SELECT * FROM prepare_metadata ANTI JOIN crawled_labels USING (parent_asin)
)
SELECT
    merged.*,
    CASE
        WHEN earlier.parent_title IS NULL THEN 'inserted'
        WHEN earlier <> merged THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    (
        SELECT count(*)
        FROM base_reviews AS base
        WHERE base.parent_asin = merged.parent_asin
            AND [base.parent_title, base.main_category, base.parent_category]
                <> [merged.parent_title, merged.main_category, merged.parent_category]
    ) AS reviews_relabelled
FROM merged
LEFT JOIN prepare_metadata AS earlier ON earlier.parent_asin = merged.parent_asin
