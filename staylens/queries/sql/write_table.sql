SELECT 'listings' AS table_name, count(*) AS row_count FROM listings
