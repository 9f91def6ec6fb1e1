SELECT
    listing_id,
    count(*) AS calendar_days,
    avg((NOT available)::INT) AS occupancy_rate,
    avg((NOT available)::INT) FILTER (month(date) IN (6, 7, 8)) AS summer_occupancy,
    avg((NOT available)::INT) FILTER (month(date) IN (12, 1, 2)) AS winter_occupancy,
    avg(price) AS avg_calendar_price
FROM current_night_sightings
GROUP BY listing_id
