SELECT date_trunc('week', date)::DATE AS week_start, sum(calendar_price) AS revenue
FROM listing_days
WHERE week_start BETWEEN DATE '2016-01-13' AND DATE '2016-12-30'
GROUP BY week_start
