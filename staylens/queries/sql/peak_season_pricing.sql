WITH per_listing AS (
    SELECT
        listing_id AS id,
        avg(price) FILTER (month(date) IN (6, 7, 8)) AS peak,
        avg(price) FILTER (month(date) IN (1, 2, 11, 12)) AS off_peak
    FROM typed_calendar
    WHERE available AND price > 0
    GROUP BY ALL
)
SELECT
    neighbourhood,
    count(*) AS listing_count,
    avg(peak) AS peak_price,
    avg(off_peak) AS off_peak_price,
    peak_price / off_peak_price AS price_ratio
FROM per_listing JOIN priced_listings USING (id)
WHERE peak IS NOT NULL AND off_peak IS NOT NULL
GROUP BY neighbourhood
