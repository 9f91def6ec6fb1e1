SELECT
    room_type,
    count(*) AS count,
    avg(price) AS avg_price,
    median(price) AS median_price,
    avg(number_of_reviews) AS avg_reviews,
    count(*) * 100 / sum(count(*)) OVER () AS market_share
FROM typed_listings
WHERE room_type IS NOT NULL
GROUP BY room_type
