SELECT
    coalesce(strftime(date, '%Y-%m'), 'undated') AS month,
    count(*) AS row_count,
    count(*) FILTER (available) AS open_rows,
    count(*) FILTER (NOT available) AS booked_rows,
    coalesce(sum(price), 0) AS price_total
FROM typed_calendar
GROUP BY 1
