WITH sizes AS (
    SELECT count(*) AS size, row_number() OVER (ORDER BY count(*) DESC) AS place
    FROM priced_listings
    WHERE host_id IS NOT NULL
    GROUP BY host_id
), running AS (
    SELECT
        place,
        count(*) OVER () AS hosts,
        sum(size) OVER (ORDER BY place) AS held,
        sum(size) OVER () AS everything
    FROM sizes
)
SELECT
    top_percent::INT AS top_percent,
    place AS host_count,
    held::BIGINT AS listing_count,
    held * 100 / everything AS listing_share_pct
FROM running JOIN range(1, 101) AS percents(top_percent) ON place = (hosts * top_percent + 99) // 100
