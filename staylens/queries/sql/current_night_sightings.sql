SELECT listing_id, date, available, price, update_id AS last_update_id
FROM typed_calendar_updates
QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC, update_id DESC) = 1
