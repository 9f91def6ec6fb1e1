-- A line goes if it lies in a run of three lines, or of fifty words, that also starts earlier.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM (
        SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
               len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
        FROM lines
    )
    WHERE words > 0
),
runs AS (
    SELECT doc_id, min(number) AS top, max(number) AS bottom, string_agg(content, chr(10) ORDER BY place) AS content
    FROM filled, range(1, 4) AS lengths(length), range(3) AS steps(step)
    WHERE step < length
    GROUP BY doc_id, place - step, length
    HAVING count(*) = length AND (length = 3 OR sum(words) >= 50)
),
repeats AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, top) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(top, bottom + 1)) AS number, true AS goes FROM repeats
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
           count(goes) AS removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
WHERE doc_id IS NOT NULL
