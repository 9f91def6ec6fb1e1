SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::BIGINT AS lat_cell,
    floor(longitude * cells_per_degree)::BIGINT AS lon_cell,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    median(price) AS median_price
FROM positioned_listings, unnest([10, 100, 1000]) AS zooms(cells_per_degree)
GROUP BY ALL
