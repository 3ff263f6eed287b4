SELECT
    (3 - bit_count(grouping(main_category, parent_category, year)))::INTEGER AS depth,
    main_category, parent_category, year,
    count(*) AS total_reviews,
    avg(rating) AS avg_rating,
    sum(helpful_vote)::BIGINT AS total_helpful_votes,
    count(*) FILTER (verified_purchase) AS total_verified_reviews,
    count(DISTINCT user_id) AS reviewers,
    count(DISTINCT parent_asin) AS parents
FROM base_reviews
GROUP BY ROLLUP (main_category, parent_category, year)
HAVING count(*) > 0
