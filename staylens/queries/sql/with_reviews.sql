SELECT id, price, review_count, review_frequency
FROM priced_listings LEFT JOIN review_activity ON id = listing_id
