WITH centres AS MATERIALIZED (
    SELECT country, state, city, b
    FROM (${located_records}) AS a
    JOIN (${city_map_markers}) AS b USING (country, state, city)
    GROUP BY ALL
    HAVING 2 * count_if(${great_circle_km} <= 100) > count(*)
),
placed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, record.*, b
    FROM brewery_records AS record
    LEFT JOIN centres USING (country, state, city)
    WHERE record.latitude IS NOT NULL OR record.longitude IS NOT NULL
),
parsed AS (
    SELECT
        * EXCLUDE (latitude, longitude),
        [try_cast(part AS DOUBLE) FOR part IN [latitude, longitude]] AS given,
        [
            try_cast(replace(regexp_replace(part, '°\s*[NSEW]?', ''), ',', '.') AS DOUBLE)
            FOR part IN [latitude, longitude]
        ] AS numbers,
        [
            if(regexp_matches(latitude, '°\s*[SW]'), -abs(numbers[1]), numbers[1]),
            if(regexp_matches(longitude, '°\s*[SW]'), -abs(numbers[2]), numbers[2])
        ] AS point
    FROM placed
),
readings AS (
    SELECT *, unnest([
        (0, given[1], given[2], NULL),
        (1, point[1], point[2], 'notation'),
        (2, point[2], point[1], 'swapped'),
        (3, -point[1], point[2], 'latitude_sign'),
        (4, point[1], -point[2], 'longitude_sign'),
        (5, -point[1], -point[2], 'both_signs'),
        (6, NULL, NULL, NULL)
    ]::STRUCT(preference INT, latitude DOUBLE, longitude DOUBLE, correction TEXT)[]) AS a
    FROM parsed
)
SELECT id, country, state, city, a.latitude, a.longitude, a.correction
FROM readings
WHERE a.preference = 6 OR CASE
    WHEN abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND (a.latitude, a.longitude) <> (0, 0)
    THEN b IS NULL OR ${great_circle_km} <= 100
END
QUALIFY a.preference = min(a.preference) OVER (PARTITION BY row_id) AND a.preference > 0
