WITH spans AS (
    SELECT
        measure,
        min(amount) - 0.5 * (min(amount) = max(amount))::INT AS lo,
        max(amount) + 0.5 * (min(amount) = max(amount))::INT AS hi
    FROM chart_values
    GROUP BY measure
)
SELECT
    measure,
    bin::INT AS bin,
    lo + bin * (hi - lo) / 50 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    count(*) FILTER (least(floor((amount - lo) * 50 / (hi - lo)), 49) = bin) AS listing_count
FROM chart_values JOIN spans USING (measure), range(50) AS bins(bin)
GROUP BY measure, bins.bin, lo, hi
