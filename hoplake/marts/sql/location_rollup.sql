SELECT
    country, state, city, brewery_type,
    grouping(country, state, city, brewery_type)::INT AS level,
    count(*) AS "count"
FROM (SELECT ${silver_columns} FROM brewery_records)
GROUP BY ROLLUP (country, state, city, brewery_type)
HAVING count(*) > 0
