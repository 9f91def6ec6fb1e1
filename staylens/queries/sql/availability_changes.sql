-- The sightings whose flag differs from that of the same night's sighting before.
SELECT listing_id, date, available, make_timestamp(epoch_us(scraped_at))::DATE AS seen_on
FROM typed_calendar_updates
WHERE available IS NOT NULL
QUALIFY available <> lag(available) OVER (PARTITION BY listing_id, date ORDER BY scraped_at, update_id)
