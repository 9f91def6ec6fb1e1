SELECT
    id,
    price,
    listing_occupancy.* EXCLUDE (listing_id),
    price * occupancy_rate * 30 AS monthly_revenue_potential
FROM priced_listings LEFT JOIN listing_occupancy ON id = listing_id
