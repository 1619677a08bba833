WITH sites AS MATERIALIZED (${brewery_sites}),
closest AS (
    SELECT a.id, min({'distance_km': ${great_circle_km}, 'id': b.id}) AS best
    FROM sites AS a JOIN sites AS b ON a.id <> b.id
    GROUP BY a.id
)
SELECT id, best.id AS nearest_id, best.distance_km AS distance_km
FROM sites LEFT JOIN closest USING (id)
