-- Every neighbourhood with the figures of the ranking.
SELECT
    neighbourhood,
    any_value(avg_price) AS avg_price,
    median(price) AS median_price,
    count(*) AS listing_count,
    stddev_samp(price) AS price_std,
    coalesce(sum(number_of_reviews), 0)::BIGINT AS total_reviews,
    avg(occupancy_rate) AS avg_occupancy,
    any_value(rank) AS rank
FROM priced_listings
JOIN average_rank USING (neighbourhood)
LEFT JOIN listing_occupancy ON id = listing_id
GROUP BY neighbourhood
