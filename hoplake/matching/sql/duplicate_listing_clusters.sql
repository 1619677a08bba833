WITH RECURSIVE contacts AS (
    SELECT
        id,
        regexp_extract_all(phone, '[0-9]') AS digits,
        [nullif(lower(trim(part, ' ')), '') FOR part IN [country, state, city, address_1]]
            AS address
    FROM brewery_records
    WHERE id IS NOT NULL
),
keys AS (
    SELECT id, digits AS key FROM contacts WHERE len(digits) >= 7 AND list_unique(digits) > 1
    UNION
    SELECT id, address FROM contacts WHERE list_count(address) = 4
),
links AS MATERIALIZED (SELECT a.id, b.id AS other_id FROM keys AS a JOIN keys AS b USING (key)),
reached AS (
    SELECT id, id AS other_id FROM contacts
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON reached.other_id = links.id
)
SELECT id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY id
