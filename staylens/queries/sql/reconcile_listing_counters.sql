WITH reviewed AS (
    SELECT listing_id AS id, count(DISTINCT reviews.id) AS review_ids FROM reviews GROUP BY 1
), opened AS (
    SELECT listing_id AS id, count(DISTINCT date) FILTER (available = 't') AS counted_open_days
    FROM calendar
    GROUP BY 1
)
SELECT
    id,
    number_of_reviews AS stated_reviews,
    coalesce(review_ids, 0) AS counted_reviews,
    stated_reviews - counted_reviews AS review_gap,
    availability_365 AS stated_open_days,
    counted_open_days,
    stated_open_days - counted_open_days AS open_days_gap
FROM listings LEFT JOIN reviewed USING (id) LEFT JOIN opened USING (id)
