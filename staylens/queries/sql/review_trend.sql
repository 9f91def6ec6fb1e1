WITH ages AS (
    SELECT DISTINCT listing_id, id, max(date) OVER () - date AS age FROM reviews WHERE date IS NOT NULL
)
SELECT
    listing_id,
    count(*) FILTER (age BETWEEN 0 AND 364) AS recent_reviews,
    count(*) FILTER (age BETWEEN 365 AND 729) AS prior_reviews,
    (recent_reviews - prior_reviews) / nullif(prior_reviews, 0) * 100 AS growth_pct,
    CASE
        WHEN recent_reviews = 0 AND prior_reviews = 0 THEN 'dormant'
        WHEN recent_reviews > prior_reviews THEN 'rising'
        WHEN recent_reviews < prior_reviews THEN 'falling'
        ELSE 'steady'
    END AS trend,
    min(age)::INT AS days_since_review
FROM ages
GROUP BY listing_id
