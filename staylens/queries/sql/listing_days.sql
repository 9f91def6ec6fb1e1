SELECT
    id,
    neighbourhood,
    zipcode,
    room_type,
    bedrooms,
    typed_listings.price,
    date,
    flag_text AS available,
    typed_calendar.price AS calendar_price
FROM typed_listings JOIN typed_calendar ON id = listing_id
