SELECT
    host_id,
    count(*) AS listing_count,
    count(DISTINCT neighbourhood) AS neighbourhood_count,
    avg(price) AS avg_price,
    avg(occupancy_rate) AS avg_occupancy,
    sum(price * occupancy_rate * 30) AS monthly_revenue_potential,
    first(id ORDER BY price DESC, id) AS top_listing_id,
    rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM priced_listings LEFT JOIN listing_occupancy ON id = listing_id
WHERE host_id IS NOT NULL
GROUP BY host_id
