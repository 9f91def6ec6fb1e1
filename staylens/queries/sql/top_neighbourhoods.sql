SELECT * FROM neighbourhood_league ORDER BY rank, neighbourhood LIMIT 10
