-- One row per listing and date with a readable flag.
SELECT listing_id, date, bool_or(NOT available) AS booked, max(price) FILTER (price > 0) AS own_price
FROM typed_calendar
WHERE date IS NOT NULL AND available IS NOT NULL
GROUP BY ALL
