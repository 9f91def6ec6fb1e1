SELECT
    own.id,
    own.price,
    count(*) AS comparable_count,
    avg(other.price) AS market_avg,
    median(other.price) AS market_median,
    (count(*) FILTER (other.price < own.price) + count(*) FILTER (other.price <= own.price) + 1)
        * 50 / count(*) AS price_percentile,
    CASE
        WHEN price_percentile <= 25 THEN 'Budget (Bottom 25%)'
        WHEN price_percentile <= 50 THEN 'Below Average'
        WHEN price_percentile <= 75 THEN 'Above Average'
        ELSE 'Premium (Top 25%)'
    END AS position
FROM clean_listings AS own
JOIN clean_listings AS other ON own.neighbourhood = other.neighbourhood OR own.room_type = other.room_type
GROUP BY own.id, own.price
