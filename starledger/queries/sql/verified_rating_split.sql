SELECT
    main_category, year,
    count(*) FILTER (verified_purchase) AS verified_reviews,
    count(*) FILTER (verified_purchase IS NOT TRUE) AS unverified_reviews,
    avg(rating) FILTER (verified_purchase) AS verified_avg_rating,
    avg(rating) FILTER (verified_purchase IS NOT TRUE) AS unverified_avg_rating,
    verified_reviews / count(*) AS verified_share
FROM base_reviews
GROUP BY main_category, year
