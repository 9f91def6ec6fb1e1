SELECT 'price_by_zipcode' AS sheet, zipcode AS label, avg_price AS measure FROM price_by_zipcode
UNION ALL
SELECT 'price_by_selected_zipcodes', zipcode, avg_price FROM price_by_selected_zipcodes
UNION ALL
SELECT 'weekly_calendar_revenue', week_start::VARCHAR, revenue FROM weekly_calendar_revenue
UNION ALL
SELECT 'price_by_bedrooms', bedrooms::VARCHAR, avg_price FROM price_by_bedrooms
UNION ALL
SELECT 'listings_by_bedrooms', bedrooms::VARCHAR, listing_count FROM listings_by_bedrooms
