WITH steps AS (
    SELECT
        date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE AS month_start,
        delisted,
        coalesce(
            lag(if(delisted, 'gone', 'listed')) OVER (PARTITION BY listing_id ORDER BY scraped_at, update_id),
            if(listing_id IN (SELECT id FROM listings), 'listed', 'unseen')
        ) AS before
    FROM typed_listing_updates
)
SELECT
    month_start,
    count(*) FILTER (before = 'unseen' AND NOT delisted) AS new_listings,
    count(*) FILTER (before = 'listed' AND delisted) AS delistings,
    count(*) FILTER (before = 'gone' AND NOT delisted) AS returns,
    new_listings - delistings + returns AS net_change
FROM steps
GROUP BY month_start
