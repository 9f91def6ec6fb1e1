SELECT id, name, host_id, neighbourhood, latitude, longitude, room_type, price, NULL AS last_update_id
FROM typed_listings
WHERE id NOT IN (SELECT listing_id FROM listing_updates)
UNION ALL
SELECT listing_id, name, host_id, neighbourhood, latitude, longitude, room_type, price, update_id
FROM typed_listing_updates
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, update_id DESC) = 1
    AND NOT delisted
