SELECT
    id,
    neighbourhood,
    price,
    avg_price AS neighborhood_avg_price,
    median(price) OVER area AS neighborhood_median_price,
    stddev_samp(price) OVER area AS neighborhood_price_std,
    count(*) OVER area AS neighborhood_price_count,
    count(*) OVER area AS neighborhood_listing_count,
    rank AS neighborhood_rank,
    (price - avg_price) / avg_price * 100 AS price_vs_neighborhood
FROM priced_listings JOIN average_rank USING (neighbourhood)
WINDOW area AS (PARTITION BY neighbourhood)
