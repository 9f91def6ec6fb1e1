SELECT
    id,
    price,
    CASE
        WHEN price <= quantile_cont(price, 0.25) OVER () THEN 'Budget'
        WHEN price <= quantile_cont(price, 0.5) OVER () THEN 'Mid-Range'
        WHEN price <= quantile_cont(price, 0.75) OVER () THEN 'Premium'
        ELSE 'Luxury'
    END AS price_category
FROM priced_listings
