SELECT *
FROM base_reviews
WHERE year IN (2022, 2023) AND rating IN (1, 2, 4, 5) AND parent_asin IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY parent_asin) >= 20
