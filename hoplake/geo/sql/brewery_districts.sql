WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, other_id FROM (${close_site_pairs}) WHERE distance_km <= 0.25
),
reached AS (
    SELECT id, other_id FROM links
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON reached.other_id = links.id
)
SELECT id, min(other_id) AS district_id, count(*) AS district_size
FROM reached
GROUP BY id
