SELECT
    listing_id,
    date_trunc('week', seen_on)::DATE AS week_start,
    count(*) FILTER (NOT available) AS bookings,
    count(*) FILTER (available) AS cancellations,
    avg(date - seen_on) FILTER (NOT available) AS avg_lead_days
FROM availability_changes
GROUP BY ALL
