-- The records that have a valid point, with numeric coordinates.
SELECT *
FROM (${cast_to_double})
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND (latitude <> 0 OR longitude <> 0)
