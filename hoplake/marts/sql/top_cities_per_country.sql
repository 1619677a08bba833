WITH cities AS (
    SELECT
        country, state, city,
        sum("count")::BIGINT AS "count",
        first(brewery_type ORDER BY "count" DESC, brewery_type) FILTER (brewery_type IS NOT NULL)
            AS leading_type
    FROM (${count_by_location})
    WHERE country <> '' AND state <> '' AND city <> ''
    GROUP BY country, state, city
)
SELECT
    country, state, city, "count",
    (rank() OVER (PARTITION BY country ORDER BY "count" DESC))::INT AS city_rank,
    leading_type
FROM cities
QUALIFY city_rank <= 10
