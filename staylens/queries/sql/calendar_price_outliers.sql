SELECT
    listing_id,
    date,
    price,
    avg(price) OVER own AS listing_avg_price,
    (price - avg(price) OVER own) / stddev_samp(price) OVER own AS price_zscore
FROM typed_calendar
WHERE price > 0
WINDOW own AS (PARTITION BY listing_id)
QUALIFY min(price) OVER own < max(price) OVER own AND abs(round(price_zscore, 9)) > 3
