WITH pages AS (${landed_pages}),
published AS (
    SELECT * FROM (${records_of_pages})
    QUALIFY NOT bool_or(${lacks_required_field}) OVER (PARTITION BY run_date)
)
SELECT run_date, country, state, city, brewery_type, count(*) AS "count"
FROM published
GROUP BY ALL
