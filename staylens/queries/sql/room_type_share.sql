SELECT
    room_type,
    listing_count,
    listing_count * 100 / sum(listing_count) OVER () AS share_pct,
    row_number() OVER (ORDER BY listing_count DESC, room_type)::INT AS sort_order
FROM price_by_room_type
