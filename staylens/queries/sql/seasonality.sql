WITH means AS (
    SELECT avg(summer_occupancy) AS summer, avg(winter_occupancy) AS winter FROM with_occupancy
)
SELECT
    summer AS summer_occupancy,
    winter AS winter_occupancy,
    CASE WHEN winter > 0 THEN (summer - winter) / winter * 100 ELSE 0 END AS seasonal_variation
FROM means
