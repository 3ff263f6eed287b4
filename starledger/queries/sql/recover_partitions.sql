SELECT year, month, count(*) AS row_count, year > 2022 AS newly_added FROM silver_reviews GROUP BY ALL
