SELECT * FROM current_night_sightings
UNION ALL
SELECT listing_id, date, bool_and(available), max(price), NULL
FROM typed_calendar ANTI JOIN calendar_updates USING (listing_id, date)
WHERE date IS NOT NULL
GROUP BY listing_id, date
