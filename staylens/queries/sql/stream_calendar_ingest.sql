SELECT
    update_id,
    listing_id,
    date,
    available,
    price,
    CASE
        WHEN available IS NULL THEN 'bad_flag'
        WHEN price_text IS NOT NULL AND (price IS NULL OR price < 0) THEN 'bad_price'
        ELSE 'stored'
    END AS outcome
FROM typed_calendar_updates
