SELECT neighbourhood, avg_price, row_number() OVER (ORDER BY rank DESC, neighbourhood)::INT AS sort_order
FROM (SELECT * FROM average_rank ORDER BY rank, neighbourhood LIMIT 15)
