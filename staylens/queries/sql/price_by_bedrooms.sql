SELECT bedrooms, avg(price) AS avg_price FROM listing_days WHERE bedrooms <> 0 GROUP BY bedrooms
