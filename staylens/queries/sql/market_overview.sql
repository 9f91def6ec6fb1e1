WITH leaders AS (
    SELECT
        (SELECT neighbourhood FROM average_rank ORDER BY rank, neighbourhood LIMIT 1) AS area,
        (SELECT room_type FROM room_type_share WHERE sort_order = 1) AS room
)
SELECT
    count(*) AS total_listings,
    count(DISTINCT coalesce(host_id, 0)) AS total_hosts,
    avg(price) AS avg_price,
    median(price) AS median_price,
    min(price) AS min_price,
    max(price) AS max_price,
    (SELECT coalesce(area, 'N/A') FROM leaders) AS top_neighborhood,
    (SELECT coalesce(room, 'N/A') FROM leaders) AS most_common_room_type,
    (SELECT coalesce(room, 'N/A') FROM leaders) AS dominant_room_type,
    (SELECT avg(occupancy_rate) FROM with_occupancy) AS avg_occupancy,
    (SELECT seasonal_variation FROM seasonality) AS seasonal_premium
FROM priced_listings
