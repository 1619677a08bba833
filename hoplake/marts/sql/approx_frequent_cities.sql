SELECT country, state, city, count(*) AS estimated_count
FROM brewery_records
WHERE country <> '' AND state <> '' AND city <> ''
GROUP BY country, state, city
QUALIFY estimated_count * 200 >= sum(estimated_count) OVER ()
