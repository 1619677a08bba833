WITH pages AS (${landed_pages}),
bronze AS (SELECT run_date, count(*) AS page_count FROM pages GROUP BY run_date),
silver AS (
    SELECT
        run_date,
        count(*) AS records,
        count(*) FILTER (${lacks_required_field}) AS invalid_rows,
        count(DISTINCT (country, state, city, brewery_type)) AS group_count
    FROM (${records_of_pages})
    GROUP BY run_date
)
SELECT
    run_date,
    CASE
        WHEN page_count IS NULL THEN 'bronze'
        WHEN records IS NULL THEN 'silver'
        WHEN invalid_rows > 0 THEN 'validation'
    END AS failed_stage,
    invalid_rows,
    coalesce(last_value(page_count IGNORE NULLS) OVER so_far, 0) AS bronze_pages,
    coalesce(last_value(records IGNORE NULLS) OVER so_far, 0) AS silver_rows,
    coalesce(last_value(if(invalid_rows = 0, group_count, NULL) IGNORE NULLS) OVER so_far, 0)
        AS gold_rows
FROM (SELECT DISTINCT run_date FROM api_responses)
LEFT JOIN bronze USING (run_date)
LEFT JOIN silver USING (run_date)
WINDOW so_far AS (ORDER BY run_date)
