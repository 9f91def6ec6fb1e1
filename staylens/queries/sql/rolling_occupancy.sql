WITH days AS (
    SELECT neighbourhood, date, count(*) AS nights, count(*) FILTER (booked) AS booked_nights
    FROM calendar_nights JOIN priced_listings ON id = listing_id
    GROUP BY ALL
)
SELECT
    *,
    booked_nights / nights AS occupancy,
    sum(booked_nights) OVER last_7 / sum(nights) OVER last_7 AS occupancy_7d,
    sum(booked_nights) OVER last_30 / sum(nights) OVER last_30 AS occupancy_30d
FROM days
WINDOW
    last_7 AS (PARTITION BY neighbourhood ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (PARTITION BY neighbourhood ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
