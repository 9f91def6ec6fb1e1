SELECT id, price FROM priced_listings
