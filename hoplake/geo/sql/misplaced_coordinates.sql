SELECT id, country, state, city, a.latitude, a.longitude, ${great_circle_km} AS distance_km
FROM (${located_records}) AS a
JOIN (${city_map_markers}) AS b USING (country, state, city)
WHERE b.located >= 5 AND distance_km > 100
