SELECT id, count(*) - 1 AS neighbours
FROM (${close_site_pairs})
WHERE distance_km <= 0.5
GROUP BY id
