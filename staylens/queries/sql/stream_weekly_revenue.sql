SELECT
    zipcode,
    date_trunc('week', date)::DATE AS week_start,
    count(*) AS listing_days,
    sum(calendar_price) AS revenue
FROM listing_days
WHERE zipcode IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
