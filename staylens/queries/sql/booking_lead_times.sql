WITH weeks AS (
    SELECT
        date_trunc('month', date)::DATE AS month_start,
        (greatest(date - seen_on, 0) // 7)::INT AS weeks_ahead,
        count(*) AS bookings
    FROM availability_changes
    WHERE NOT available
    GROUP BY ALL
)
SELECT
    weeks.*,
    sum(other.bookings) FILTER (other.weeks_ahead >= weeks.weeks_ahead) * 100 / sum(other.bookings)
        AS booked_by_then_pct
FROM weeks JOIN weeks AS other USING (month_start)
GROUP BY ALL
