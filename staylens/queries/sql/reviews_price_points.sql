SELECT id, number_of_reviews, price, room_type
FROM clean_listings
WHERE price <= 500 AND number_of_reviews <= 200
