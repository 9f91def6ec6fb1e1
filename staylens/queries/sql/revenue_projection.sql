WITH scenarios AS (
    SELECT
        probe_id,
        if(NOT isnan(price), price, NULL) AS nightly_rate,
        if(NOT isnan(occupancy_rate), occupancy_rate, 0.7) AS rate
    FROM price_probes
)
SELECT
    probe_id,
    nightly_rate,
    rate * 100 AS occupancy_rate,
    nightly_rate * rate AS daily_revenue,
    daily_revenue * 7 AS weekly_revenue,
    daily_revenue * 30 AS monthly_revenue,
    daily_revenue * 365 AS annual_revenue
FROM scenarios
