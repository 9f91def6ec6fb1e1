WITH moments AS (
    SELECT
        avg(price) AS mean_price,
        median(price) AS median_price,
        stddev_samp(price) AS std_price,
        min(price) AS min_price,
        max(price) AS max_price,
        quantile_cont(price, 0.25) AS p25,
        quantile_cont(price, 0.5) AS p50,
        quantile_cont(price, 0.75) AS p75,
        quantile_cont(price, 0.9) AS p90,
        quantile_cont(price, 0.95) AS p95,
        count(*)::DOUBLE AS n,
        sum(price_zscore ** 3) AS cubes,
        sum(price_zscore ** 4) AS fourths
    FROM global_price_zscore
)
SELECT
    * EXCLUDE (n, cubes, fourths),
    CASE WHEN n >= 3 THEN coalesce(n / ((n - 1) * (n - 2)) * cubes, 0) END AS skewness,
    CASE WHEN n >= 4 THEN coalesce(
        n * (n + 1) / ((n - 1) * (n - 2) * (n - 3)) * fourths - 3 * (n - 1) ** 2 / ((n - 2) * (n - 3)),
        0
    ) END AS kurtosis
FROM moments
