WITH pages AS (SELECT line_id, payload FROM bronze_pages),
expected AS (SELECT list(column_name) AS names FROM (DESCRIBE brewery_records)),
fields AS (
    SELECT
        line_id, record,
        unnest(list_distinct(json_keys(record) || (SELECT names FROM expected))) AS field_name
    FROM (${records_of_pages})
    WHERE kind IN ('array', 'object')
),
typed AS (SELECT *, json_type(record, '$."' || field_name || '"') AS found FROM fields)
SELECT
    field_name,
    CASE
        WHEN found IS NULL THEN 'missing'
        WHEN found = 'VARCHAR' THEN 'string'
        WHEN found IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(found)
        ELSE 'number'
    END AS json_type,
    count(*) AS records,
    min(line_id) AS first_line_id,
    any_value(list_contains((SELECT names FROM expected), field_name)) AS in_schema
FROM typed
GROUP BY 1, 2
