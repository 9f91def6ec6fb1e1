SELECT
    id,
    CASE room_type
        WHEN 'Entire home/apt' THEN 'Entire Home'
        WHEN 'Private room' THEN 'Private Room'
        WHEN 'Shared room' THEN 'Shared Room'
        WHEN 'Hotel room' THEN 'Hotel Room'
        ELSE room_type
    END AS room_type
FROM listings
