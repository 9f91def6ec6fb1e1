SELECT
    price_category,
    list_position(['Budget', 'Mid-Range', 'Premium', 'Luxury'], price_category) AS tier_order,
    count(*) AS listing_count
FROM price_tier
GROUP BY price_category
