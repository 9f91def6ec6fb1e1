WITH dearest AS (
    SELECT neighbourhood
    FROM typed_listings
    WHERE neighbourhood IS NOT NULL AND price IS NOT NULL
    GROUP BY neighbourhood
    ORDER BY round(avg(price), 9) DESC, neighbourhood
    LIMIT 1
), commonest AS (
    SELECT room_type FROM room_type_summary ORDER BY count DESC, room_type LIMIT 1
)
SELECT
    count(*) AS total_listings,
    count(DISTINCT host_id) AS total_hosts,
    avg(price) AS avg_price,
    median(price) AS median_price,
    min(price) AS min_price,
    max(price) AS max_price,
    coalesce((SELECT * FROM dearest), 'N/A') AS top_neighborhood,
    coalesce((SELECT * FROM commonest), 'N/A') AS most_common_room_type,
    coalesce((SELECT * FROM commonest), 'N/A') AS dominant_room_type,
    1 - avg(availability_365) / 365 AS avg_occupancy,
    0::DOUBLE AS seasonal_premium
FROM typed_listings
