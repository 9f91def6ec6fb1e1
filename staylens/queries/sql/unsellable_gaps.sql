SELECT
    id,
    minimum_nights,
    count(*) AS gaps,
    sum(days_since_previous)::BIGINT AS gap_nights,
    gap_nights * price AS gap_value
FROM booked_stretches AS stretch JOIN priced_listings ON id = listing_id
WHERE days_since_previous < minimum_nights
    AND days_since_previous = (
        SELECT count(*)
        FROM calendar_nights AS night
        WHERE night.listing_id = stretch.listing_id
            AND NOT night.booked
            AND night.date BETWEEN first_night - days_since_previous AND first_night - 1
    )
GROUP BY id, minimum_nights, price
