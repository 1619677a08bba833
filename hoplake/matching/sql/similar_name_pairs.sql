WITH names AS (
    SELECT DISTINCT id, (country, state, city) AS place, lower(name) AS name
    FROM brewery_records
    WHERE id IS NOT NULL AND country <> '' AND state <> '' AND city <> ''
),
sets AS MATERIALIZED (
    SELECT
        id, place, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS grams
    FROM names
    WHERE length(name) >= 3
),
scored AS (
    SELECT
        a.id AS id_a, b.id AS id_b,
        list_unique(a.grams || b.grams) AS either,
        len(a.grams) + len(b.grams) - either AS shared
    FROM sets AS a JOIN sets AS b ON a.place = b.place AND a.id < b.id
)
SELECT id_a, id_b, max(shared / either) AS similarity
FROM scored
WHERE shared * 5 >= either * 4
GROUP BY ALL
