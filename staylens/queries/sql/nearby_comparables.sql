SELECT
    own.id,
    row_number() OVER (PARTITION BY own.id ORDER BY distance_m, other.id)::INT AS nearness,
    other.id AS comparable_id,
    distance_m,
    own.price - other.price AS price_gap
FROM listing_distances
JOIN priced_listings AS own USING (id)
JOIN priced_listings AS other ON other.id = other_id
WHERE own.room_type = other.room_type
QUALIFY nearness <= 5
