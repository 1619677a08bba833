SELECT
    id,
    count(*) AS records,
    count(DISTINCT record) AS versions,
    count(DISTINCT (nullif(country, ''), state, city, brewery_type)) AS gold_groups
FROM brewery_records AS record
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
