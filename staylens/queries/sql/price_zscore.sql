SELECT
    id,
    neighbourhood,
    price,
    CASE
        WHEN min(price) OVER area = max(price) OVER area THEN 0
        ELSE (price - avg(price) OVER area) / stddev_samp(price) OVER area
    END AS price_zscore
FROM priced_listings
WINDOW area AS (PARTITION BY neighbourhood)
