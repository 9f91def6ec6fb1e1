-- The host and path of each page, and the longest rule of url_verdicts that fits them.
WITH rules(suffix, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
GROUP BY page_id, host, path
