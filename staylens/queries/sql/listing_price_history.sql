WITH kept AS (
    SELECT listing_id, scraped_at, delisted, CASE WHEN NOT delisted THEN price END AS price
    FROM typed_listing_updates
    QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY update_id DESC) = 1
), marked AS (
    SELECT
        *,
        delisted IS DISTINCT FROM lag(delisted) OVER own
            OR price IS DISTINCT FROM lag(price) OVER own AS changed
    FROM kept
    WINDOW own AS (PARTITION BY listing_id ORDER BY scraped_at)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY listing_id ORDER BY scraped_at)::INT AS version
    FROM marked
)
SELECT
    listing_id,
    version,
    delisted,
    price,
    min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY listing_id, version, delisted, price
