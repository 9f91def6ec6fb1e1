-- Every ordered pair of listings at most a kilometre apart, to the millimetre.
WITH points AS (
    SELECT id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM listings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT
    a.id,
    b.id AS other_id,
    round(2 * 6371000 * asin(sqrt(least(
        1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    ))), 3) AS distance_m
FROM points AS a JOIN points AS b ON b.lat BETWEEN a.lat - 0.0002 AND a.lat + 0.0002
WHERE a.id <> b.id AND distance_m <= 1000
