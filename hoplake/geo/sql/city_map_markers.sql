WITH cities AS (
    SELECT country, state, city, count(*) AS "count"
    FROM brewery_records
    WHERE country <> '' AND state <> '' AND city <> ''
    GROUP BY ALL
),
medians AS (
    SELECT
        country, state, city,
        count(*) AS points,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
    FROM (${located_records})
    GROUP BY country, state, city
)
SELECT cities.*, coalesce(points, 0) AS located, latitude, longitude
FROM cities LEFT JOIN medians USING (country, state, city)
