-- Each listing update once, with a numeric price.
SELECT DISTINCT * REPLACE (
    CASE
        WHEN trim(translate(price, '$,', ''), ' ') = '' THEN 0
        WHEN regexp_full_match(translate(price, '$,', ''), ' *-?[0-9]+(\.[0-9]+)? *')
            THEN translate(price, '$,', '')::DOUBLE
    END AS price
)
FROM listing_updates
