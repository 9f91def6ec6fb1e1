-- The values under the two histograms and their curves.
SELECT 'price' AS measure, price AS amount FROM priced_listings WHERE price <= 500
UNION ALL
SELECT 'availability_365', coalesce(availability_365, 0) FROM priced_listings
