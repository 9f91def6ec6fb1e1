WITH shapes AS (
    SELECT measure, min(amount) AS lo, max(amount) AS hi, stddev_samp(amount) * pow(count(*), -0.2) AS h
    FROM chart_values
    GROUP BY measure
    HAVING lo < hi
), grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x FROM shapes, range(200) AS points(point)
), curves AS (
    SELECT
        measure,
        point,
        x,
        sum(exp(-pow((x - amount) / h, 2) / 2) / (h * sqrt(2 * pi())) * (hi - lo) / 50) AS density
    FROM grid JOIN chart_values USING (measure)
    GROUP BY ALL
)
SELECT measure, point::INT AS point, x, CASE WHEN density < 1e-12 THEN 0 ELSE density END AS scaled_density
FROM curves
