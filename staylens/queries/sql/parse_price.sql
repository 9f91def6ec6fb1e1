SELECT id, listings.price AS price_text, typed_listings.price
FROM listings JOIN typed_listings USING (id)
