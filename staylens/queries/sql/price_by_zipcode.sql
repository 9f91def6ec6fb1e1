SELECT zipcode, avg(price) AS avg_price FROM listing_days WHERE zipcode IS NOT NULL GROUP BY zipcode
