SELECT
    count(*) AS total_rows,
    count(*) FILTER (${lacks_required_field}) AS invalid_rows,
    invalid_rows = 0 AS passed
FROM brewery_records
