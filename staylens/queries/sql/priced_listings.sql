SELECT * REPLACE (coalesce(neighbourhood, 'Unknown') AS neighbourhood)
FROM typed_listings
WHERE price > 0
