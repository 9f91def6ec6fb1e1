WITH seen_listings AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(received_at)))::DATE AS received FROM typed_listing_updates
), seen_nights AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(received_at)))::DATE AS received FROM typed_calendar_updates
), quarters AS (
    SELECT received AS quarter_start FROM seen_listings UNION SELECT received FROM seen_nights
), markets AS (
    SELECT quarter_start, id, coalesce(neighbourhood, 'Unknown') AS neighbourhood, price
    FROM (
        SELECT quarter_start, listing_id AS id, delisted, neighbourhood, price, scraped_at, update_id
        FROM quarters JOIN seen_listings ON received <= quarter_start
        UNION ALL
        SELECT quarter_start, id, false, neighbourhood, price, NULL, NULL FROM typed_listings, quarters
    )
    QUALIFY row_number() OVER (PARTITION BY quarter_start, id ORDER BY scraped_at DESC NULLS LAST, update_id DESC) = 1
        AND NOT delisted AND price > 0
), nights AS (
    SELECT *
    FROM (
        SELECT quarter_start, listing_id AS id, date, available, price, scraped_at, update_id
        FROM quarters JOIN seen_nights ON received <= quarter_start
        UNION ALL
        SELECT quarter_start, listing_id, date, bool_and(available), max(price), NULL, NULL
        FROM typed_calendar, quarters
        WHERE date IS NOT NULL
        GROUP BY quarter_start, listing_id, date
    )
    QUALIFY row_number() OVER (
        PARTITION BY quarter_start, id, date ORDER BY scraped_at DESC NULLS LAST, update_id DESC
    ) = 1
), occupancies AS (
    SELECT quarter_start, id, avg((NOT available)::INT) AS occupancy_rate, avg(price) AS avg_calendar_price,
        count(*) AS calendar_days
    FROM nights
    GROUP BY quarter_start, id
), areas AS (
    SELECT quarter_start, neighbourhood, avg(price) AS mean, stddev_samp(price) AS std,
        min(price) < max(price) AS varies,
        rank() OVER (PARTITION BY quarter_start ORDER BY round(avg(price), 9) DESC)
            + (count(*) OVER (PARTITION BY quarter_start, round(avg(price), 9)) - 1) / 2 AS rank
    FROM markets
    GROUP BY quarter_start, neighbourhood
), quartiles AS (
    SELECT quarter_start, quantile_cont(price, [0.25, 0.5, 0.75]) AS bounds FROM markets GROUP BY quarter_start
)
SELECT
    quarter_start,
    id,
    neighbourhood,
    price,
    CASE
        WHEN price <= round(bounds[1], 9) THEN 'Budget'
        WHEN price <= round(bounds[2], 9) THEN 'Mid-Range'
        WHEN price <= round(bounds[3], 9) THEN 'Premium'
        ELSE 'Luxury'
    END AS price_category,
    if(varies, (price - mean) / std, 0) AS price_zscore,
    occupancy_rate,
    avg_calendar_price,
    calendar_days,
    price * occupancy_rate * 30 AS monthly_revenue_potential,
    mean AS neighborhood_avg_price,
    rank AS neighborhood_rank
FROM markets
JOIN areas USING (quarter_start, neighbourhood)
JOIN quartiles USING (quarter_start)
LEFT JOIN occupancies USING (quarter_start, id)
