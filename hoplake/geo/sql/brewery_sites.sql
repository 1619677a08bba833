-- One point per located id.
SELECT DISTINCT ON (id) id, latitude, longitude
FROM (${located_records})
WHERE id IS NOT NULL
ORDER BY id, latitude, longitude
