SELECT id, neighbourhood, room_type, price
FROM typed_listings
QUALIFY abs(price - avg(price) OVER ()) <= 3 * stddev_samp(price) OVER () + 1e-9
