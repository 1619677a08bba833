-- All pairs of sites, each site with itself too, that are less than about a kilometre apart.
WITH sites AS MATERIALIZED (${brewery_sites})
SELECT a.id AS id, b.id AS other_id, ${great_circle_km} AS distance_km
FROM sites AS a JOIN sites AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
