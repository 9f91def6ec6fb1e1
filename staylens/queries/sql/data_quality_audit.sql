SELECT
    'listings_unpriced' AS check_name,
    count(*) AS rows_checked,
    count(*) FILTER (price IS NULL OR price <= 0) AS rows_failed
FROM typed_listings
UNION ALL
SELECT 'listings_incomplete', count(*), count(*) FILTER (
    name IS NULL OR host_id IS NULL OR neighbourhood IS NULL OR room_type IS NULL
    OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
)
FROM listings
UNION ALL
SELECT 'listings_no_calendar', count(*), count(*) FILTER (id NOT IN (SELECT listing_id FROM calendar))
FROM listings
UNION ALL
SELECT 'calendar_orphan', count(*), count(*) FILTER (listing_id NOT IN (SELECT id FROM listings))
FROM calendar
UNION ALL
SELECT 'calendar_undated', count(*), count(*) - count(date) FROM calendar
UNION ALL
SELECT 'calendar_bad_flag', count(*), count(*) - count(available) FROM typed_calendar
UNION ALL
SELECT 'calendar_bad_price', count(*), count(price_text) - count(price) FROM typed_calendar
UNION ALL
SELECT 'calendar_repeated_night', count(*),
    count(date) - count(DISTINCT (listing_id, date)) FILTER (date IS NOT NULL)
FROM calendar
UNION ALL
SELECT 'reviews_orphan', count(*), count(*) FILTER (listing_id NOT IN (SELECT id FROM listings))
FROM reviews
UNION ALL
SELECT 'reviews_undated', count(*), count(*) - count(date) FROM reviews
UNION ALL
SELECT 'reviews_repeated', count(*), count(*) - count(DISTINCT id) FROM reviews
