-- All calendar rows with a numeric price and a boolean flag, next to their texts.
SELECT * REPLACE (
    CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available,
    CASE
        WHEN trim(translate(price, '$,', ''), ' ') = '' THEN 0
        WHEN regexp_full_match(translate(price, '$,', ''), ' *-?[0-9]+(\.[0-9]+)? *')
            THEN translate(price, '$,', '')::DOUBLE
    END AS price
), available AS flag_text, price AS price_text
FROM calendar
