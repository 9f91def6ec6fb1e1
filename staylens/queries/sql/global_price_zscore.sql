SELECT
    id,
    price,
    CASE
        WHEN min(price) OVER () < max(price) OVER ()
            THEN (price - avg(price) OVER ()) / stddev_samp(price) OVER ()
    END AS price_zscore
FROM priced_listings
