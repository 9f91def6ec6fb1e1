WITH means AS (
    SELECT neighbourhood, avg(price) AS avg_price, round(avg(price), 9) AS level
    FROM priced_listings
    GROUP BY neighbourhood
)
SELECT
    neighbourhood,
    avg_price,
    rank() OVER (ORDER BY level DESC) + (count(*) OVER (PARTITION BY level) - 1) / 2 AS rank
FROM means
