WITH addresses AS (
    SELECT *, regexp_replace(lower(trim(website_url, ' ')), '^https?://', '') AS address
    FROM brewery_records
)
SELECT
    regexp_replace(regexp_extract(address, '^[^/?#:]*'), '^www\.', '') AS host,
    count(DISTINCT id) AS breweries,
    count(DISTINCT nullif(country, '')) AS countries,
    count(DISTINCT (country, state, city)) FILTER (country <> '' AND state <> '' AND city <> '')
        AS cities
FROM addresses
WHERE id IS NOT NULL AND contains(host, '.') AND regexp_full_match(host, '[a-z0-9.-]+')
GROUP BY host
HAVING breweries > 1
