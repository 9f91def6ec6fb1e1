SELECT room_type, avg(price) AS avg_price, median(price) AS median_price, count(*) AS listing_count
FROM clean_listings
WHERE room_type IS NOT NULL
GROUP BY room_type
