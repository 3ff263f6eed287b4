SELECT *, source_count + null_groups = target_count AS passed
FROM (
    SELECT
        'parents' AS check_name,
        count(DISTINCT parent_asin) AS source_count,
        (SELECT count(*) FROM parent_summary) AS target_count,
        least(count(*) - count(parent_asin), 1) AS null_groups
    FROM base_reviews
    UNION ALL
    SELECT 'months', count(DISTINCT (year, month)), (SELECT count(*) FROM monthly_stats), 0
    FROM base_reviews
    UNION ALL
    SELECT 'rows', count(*), (SELECT count(*) FROM base_reviews), 0
    FROM silver_reviews
)
