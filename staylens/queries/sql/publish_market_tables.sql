WITH published AS (
    SELECT
        'enrich_listings' AS table_name,
        count(*) AS row_count,
        coalesce(sum(monthly_revenue_potential), 0) AS control_total
    FROM with_occupancy
    UNION ALL
    SELECT 'market_overview', count(*), coalesce(sum(avg_occupancy), 0) FROM market_overview
    UNION ALL
    SELECT 'top_neighbourhoods', count(*), coalesce(sum(avg_price), 0)
    FROM (SELECT * FROM average_rank ORDER BY rank, neighbourhood LIMIT 20)
)
SELECT * FROM published WHERE EXISTS (SELECT 1 FROM listings)
