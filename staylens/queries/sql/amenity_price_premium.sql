WITH relative_prices AS (
    SELECT id, price, amenities, price / avg(price) OVER (PARTITION BY neighbourhood) AS ratio
    FROM priced_listings
), offered AS (
    SELECT DISTINCT id, lower(trim(entry, ' ')) AS amenity
    FROM relative_prices, unnest(string_split(translate(amenities, '{}"', ''), ',')) AS entries(entry)
    WHERE amenity <> ''
)
SELECT
    amenity,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    avg(ratio) AS relative_price_with,
    ((SELECT sum(ratio) FROM relative_prices) - sum(ratio))
        / nullif((SELECT count(*) FROM relative_prices) - count(*), 0) AS relative_price_without
FROM offered JOIN relative_prices USING (id)
GROUP BY amenity
