SELECT
    country, state, city, brewery_type,
    count(*) FILTER (is_current) AS "count",
    count(*) FILTER (NOT is_current) AS previous_count
FROM (
    SELECT *, true AS is_current FROM (${silver_upsert})
    UNION ALL
    SELECT ${silver_columns}, false FROM brewery_records
)
GROUP BY country, state, city, brewery_type
HAVING bool_or(is_current)
