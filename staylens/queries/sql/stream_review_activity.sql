SELECT
    listing_id,
    count(DISTINCT id) AS review_count,
    first_review,
    last_review,
    months_active,
    count(DISTINCT id) / months_active AS review_frequency
FROM reviews JOIN review_activity USING (listing_id)
GROUP BY listing_id, first_review, last_review, months_active
