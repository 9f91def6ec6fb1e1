WITH valued AS (
    SELECT id, night.date, coalesce(earlier.own_price, price) AS amount
    FROM calendar_nights AS night
    ASOF LEFT JOIN (SELECT * FROM calendar_nights WHERE own_price IS NOT NULL) AS earlier
        ON night.listing_id = earlier.listing_id AND night.date >= earlier.date
    JOIN priced_listings ON id = night.listing_id
    WHERE night.booked
)
SELECT
    id,
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS booked_nights,
    sum(amount) AS revenue,
    avg(amount) AS avg_booked_price
FROM valued
GROUP BY ALL
