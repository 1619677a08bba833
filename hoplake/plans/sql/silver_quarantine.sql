SELECT
    country,
    count(*) FILTER (NOT invalid) AS silver_rows,
    count(*) FILTER (invalid) AS quarantined_rows,
    count(DISTINCT (state, city, brewery_type)) FILTER (NOT invalid) AS gold_rows
FROM (SELECT *, ${lacks_required_field} AS invalid FROM (${silver_refine}))
GROUP BY country
