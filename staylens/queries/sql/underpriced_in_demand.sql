WITH peers AS (
    SELECT *, median(price) OVER (PARTITION BY neighbourhood, room_type) AS peer_median
    FROM priced_listings
)
SELECT
    id,
    neighbourhood,
    price,
    peer_median,
    occupancy_rate,
    review_count,
    (peer_median - price) * occupancy_rate * 30 AS monthly_gain
FROM listing_occupancy JOIN review_activity USING (listing_id) JOIN peers ON id = listing_id
WHERE review_count >= 5 AND occupancy_rate >= 0.5 AND price < peer_median * 0.8::DOUBLE
