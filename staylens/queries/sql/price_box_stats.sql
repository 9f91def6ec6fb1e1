WITH boxed AS (
    SELECT
        room_type,
        price,
        quantile_cont(price, 0.25) OVER kind AS q1,
        median(price) OVER kind AS median_price,
        quantile_cont(price, 0.75) OVER kind AS q3
    FROM clean_listings
    WHERE price <= 500 AND room_type IS NOT NULL
    WINDOW kind AS (PARTITION BY room_type)
), whiskers AS (
    SELECT
        room_type,
        least(min(q1), min(price) FILTER (price >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(max(q3), max(price) FILTER (price <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM boxed
    GROUP BY room_type
)
SELECT
    room_type,
    count(*) AS listing_count,
    q1,
    median_price,
    q3,
    whisker_low,
    whisker_high,
    count(*) FILTER (price NOT BETWEEN whisker_low AND whisker_high) AS outlier_count
FROM boxed JOIN whiskers USING (room_type)
GROUP BY room_type, q1, median_price, q3, whisker_low, whisker_high
