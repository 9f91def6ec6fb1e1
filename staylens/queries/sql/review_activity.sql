SELECT
    listing_id,
    count(id) AS review_count,
    min(date) AS first_review,
    max(date) AS last_review,
    CASE WHEN count(date) > 0 THEN greatest((last_review - first_review) / 30, 1) END AS months_active,
    review_count / months_active AS review_frequency
FROM reviews
GROUP BY listing_id
