SELECT
    column_name,
    count(*) AS total_rows,
    count(*) - count(value) AS "nulls",
    count(*) FILTER (trim(value, ' ') = '') AS blanks,
    count(DISTINCT value) AS distinct_values,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length
FROM brewery_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
