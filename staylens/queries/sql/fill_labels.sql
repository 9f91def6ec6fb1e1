SELECT
    id,
    coalesce(neighbourhood, 'Unknown') AS neighbourhood,
    coalesce(host_name, 'Unknown Host') AS host_name
FROM listings
