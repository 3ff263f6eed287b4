WITH RECURSIVE listings AS (
    SELECT parent_asin, asin, count(*) AS reviews FROM silver_reviews WHERE parent_asin <> '' GROUP BY ALL
),
reachable AS (
    SELECT parent_asin, parent_asin AS other FROM listings
    UNION
    SELECT reachable.parent_asin, there.parent_asin
    FROM reachable
    JOIN listings AS here ON here.parent_asin = reachable.other
    JOIN listings AS there ON there.asin = here.asin
)
SELECT
    parent_asin, family_id,
    count(*) OVER (PARTITION BY family_id) AS family_parents,
    sum(reviews) OVER (PARTITION BY family_id)::BIGINT AS family_reviews
FROM (SELECT parent_asin, min(other) AS family_id FROM reachable GROUP BY ALL)
JOIN (SELECT parent_asin, sum(reviews) AS reviews FROM listings GROUP BY ALL) USING (parent_asin)
