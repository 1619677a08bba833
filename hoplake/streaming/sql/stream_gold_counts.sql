SELECT country, state, city, brewery_type, count(*) AS "count"
FROM brewery_records
WHERE NOT ${lacks_required_field}
GROUP BY ALL
