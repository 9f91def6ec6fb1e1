SELECT
    listing_id,
    avg((NOT available)::INT) AS occupancy_rate,
    avg(price) AS avg_calendar_price,
    count(date) AS calendar_days,
    avg((NOT available)::INT) FILTER (month(date) IN (6, 7, 8)) AS summer_occupancy,
    avg((NOT available)::INT) FILTER (month(date) IN (12, 1, 2)) AS winter_occupancy
FROM typed_calendar
GROUP BY listing_id
