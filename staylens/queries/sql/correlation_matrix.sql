WITH wide AS (
    SELECT
        fill_numeric.* EXCLUDE (host_id, latitude, longitude),
        enrich_listings.* EXCLUDE (id, neighbourhood, room_type, price, price_category)
    FROM enrich_listings JOIN fill_numeric ON enrich_listings.id = fill_numeric.id
    -- One row of nulls keeps every pair in the result when there are no listings.
    UNION ALL BY NAME
    SELECT NULL AS id
), cells AS (
    SELECT *
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM wide)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (id))))
), pairs AS (
    SELECT a.measure AS col_a, b.measure AS col_b, nullif(corr(a.amount, b.amount), 'NaN') AS r
    FROM cells AS a JOIN cells AS b ON a.id IS NOT DISTINCT FROM b.id
    GROUP BY ALL
)
SELECT col_a, col_b, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS r FROM pairs
