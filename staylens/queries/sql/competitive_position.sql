WITH probes AS (
    SELECT probe_id, if(isnan(price), NULL, price) AS asked, neighbourhood AS area, room_type AS pattern
    FROM price_probes
), matches AS (
    SELECT pattern, list(room_type) AS room_types
    FROM (SELECT DISTINCT pattern FROM probes), (SELECT DISTINCT room_type FROM clean_listings)
    WHERE try(regexp_matches(room_type, pattern, 'i'))
    GROUP BY pattern
), compared AS (
    SELECT
        probe_id,
        asked,
        count(*) AS n,
        avg(price) AS market_avg,
        median(price) AS market_median,
        sum((price < asked)::INT) AS below,
        sum((price <= asked)::INT) AS up_to
    FROM probes
    LEFT JOIN matches USING (pattern)
    JOIN clean_listings ON neighbourhood = area OR list_contains(room_types, room_type)
    GROUP BY probe_id, asked
)
SELECT
    probe_id,
    coalesce(n, 0) AS comparable_count,
    market_avg,
    market_median,
    (below + up_to + (up_to > below)::INT) * 50 / n AS price_percentile,
    (asked - market_avg) / market_avg * 100 AS price_vs_average,
    CASE WHEN n IS NULL THEN 'No comparable listings found' END AS error
FROM price_probes LEFT JOIN compared USING (probe_id)
