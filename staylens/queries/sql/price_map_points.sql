SELECT id, longitude, latitude, price FROM clean_listings WHERE price <= 500
