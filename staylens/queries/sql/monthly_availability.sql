WITH per_listing AS (
    SELECT
        listing_id AS id,
        date_trunc('month', date)::DATE AS month_start,
        count(*) FILTER (available) AS opened,
        count(*) FILTER (NOT available) AS booked,
        sum(price) FILTER (available AND price > 0) AS price_sum,
        count(*) FILTER (available AND price > 0) AS price_count
    FROM typed_calendar
    WHERE date IS NOT NULL AND available IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT
        neighbourhood,
        month_start,
        count(*) AS listing_count,
        sum(opened)::BIGINT AS open_rows,
        sum(booked)::BIGINT AS booked_rows,
        avg(booked / (opened + booked)) AS occupancy,
        sum(price_sum) / sum(price_count) AS avg_open_price
    FROM per_listing JOIN priced_listings USING (id)
    GROUP BY ALL
)
SELECT
    months.*,
    CASE
        WHEN abs(months.occupancy - earlier.occupancy) < 1e-9 THEN 0
        ELSE months.occupancy - earlier.occupancy
    END AS occupancy_change
FROM months
LEFT JOIN months AS earlier
    ON earlier.neighbourhood = months.neighbourhood
    AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
