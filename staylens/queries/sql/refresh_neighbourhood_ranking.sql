WITH received AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month
    FROM typed_listing_updates
), months AS (
    SELECT DISTINCT received_month AS month_start FROM received
), known AS (
    SELECT month_start, listing_id, delisted, neighbourhood, price, scraped_at, update_id
    FROM months JOIN received ON received_month <= month_start
    UNION ALL
    SELECT month_start, id, false, neighbourhood, price, NULL, NULL FROM typed_listings, months
), markets AS (
    SELECT *
    FROM known
    QUALIFY row_number() OVER (
        PARTITION BY month_start, listing_id ORDER BY scraped_at DESC NULLS LAST, update_id DESC
    ) = 1
), means AS (
    SELECT
        month_start,
        coalesce(neighbourhood, 'Unknown') AS neighbourhood,
        count(*) AS listing_count,
        avg(price) AS avg_price
    FROM markets
    WHERE NOT delisted AND price > 0
    GROUP BY 1, 2
)
SELECT
    *,
    rank() OVER (PARTITION BY month_start ORDER BY round(avg_price, 9) DESC)
        + (count(*) OVER (PARTITION BY month_start, round(avg_price, 9)) - 1) / 2 AS rank
FROM means
