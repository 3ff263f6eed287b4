WITH months AS (
    SELECT year, month, year * 12 + month AS number, count(*) AS reviews, sum(rating) AS stars
    FROM silver_reviews
    GROUP BY ALL
)
SELECT
    this.year, this.month,
    this.reviews AS total_reviews,
    coalesce(max(past.reviews) FILTER (past.number = this.number - 1), 0) AS previous_month_reviews,
    coalesce(max(past.reviews) FILTER (past.number = this.number - 12), 0) AS year_ago_reviews,
    sum(past.stars) FILTER (past.number > this.number - 12)
        / sum(past.reviews) FILTER (past.number > this.number - 12) AS trailing_avg_rating,
    sum(past.reviews)::BIGINT AS cumulative_reviews
FROM months AS this
JOIN months AS past ON past.number <= this.number
GROUP BY this.year, this.month, this.reviews
