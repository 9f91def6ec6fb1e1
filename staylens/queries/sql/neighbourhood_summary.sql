SELECT
    neighbourhood,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    median(price) AS median_price,
    min(price) AS min_price,
    max(price) AS max_price,
    stddev_samp(price) AS price_std,
    coalesce(sum(number_of_reviews), 0)::BIGINT AS total_reviews,
    avg(availability_365) AS avg_availability
FROM typed_listings
WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood
