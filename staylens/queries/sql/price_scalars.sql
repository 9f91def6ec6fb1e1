SELECT id, price, price / 2 AS price_per_person, ln(1 + price) AS log_price FROM priced_listings
