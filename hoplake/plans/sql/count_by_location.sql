SELECT nullif(country, '') AS country, state, city, brewery_type, count(*) AS "count"
FROM brewery_records
GROUP BY ALL
