WITH per_listing AS (
    SELECT
        listing_id AS id,
        avg(price) FILTER (dayname(date) IN ('Friday', 'Saturday')) AS weekend,
        avg(price) FILTER (dayname(date) NOT IN ('Friday', 'Saturday')) AS midweek
    FROM typed_calendar
    WHERE available AND price > 0
    GROUP BY ALL
)
SELECT
    neighbourhood,
    count(*) AS listing_count,
    avg(weekend) AS weekend_price,
    avg(midweek) AS weekday_price,
    weekend_price / weekday_price AS price_ratio
FROM per_listing JOIN priced_listings USING (id)
WHERE weekend IS NOT NULL AND midweek IS NOT NULL
GROUP BY neighbourhood
