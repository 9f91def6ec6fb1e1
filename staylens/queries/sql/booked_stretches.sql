WITH numbered AS (
    SELECT listing_id, date, date - row_number() OVER (PARTITION BY listing_id ORDER BY date)::INT AS run
    FROM calendar_nights
    WHERE booked
)
SELECT
    listing_id,
    min(date) AS first_night,
    max(date) AS last_night,
    count(*)::INT AS nights,
    (min(date) - lag(max(date)) OVER (PARTITION BY listing_id ORDER BY run) - 1)::INT AS days_since_previous
FROM numbered
GROUP BY listing_id, run
