SELECT bedrooms, count(DISTINCT id) AS listing_count
FROM listing_days
WHERE bedrooms BETWEEN 1 AND 6
GROUP BY bedrooms
