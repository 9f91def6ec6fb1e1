WITH filters AS (
    SELECT
        enrich_listings.neighbourhood AS area,
        coalesce(enrich_listings.room_type, 'Unknown') AS room,
        price_category AS tier,
        enrich_listings.price,
        host_id,
        occupancy_rate,
        monthly_revenue_potential
    FROM enrich_listings JOIN listings USING (id)
)
SELECT
    grouping(area, room, tier)::INT AS rollup_level,
    coalesce(area, 'All') AS neighbourhood,
    coalesce(room, 'All') AS room_type,
    coalesce(tier, 'All') AS price_category,
    count(*) AS listing_count,
    count(DISTINCT host_id) AS host_count,
    avg(price) AS avg_price,
    median(price) AS median_price,
    avg(occupancy_rate) AS avg_occupancy,
    sum(monthly_revenue_potential) AS revenue_potential
FROM filters
GROUP BY CUBE (area, room, tier)
HAVING count(*) > 0
