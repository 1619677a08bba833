WITH pages AS (SELECT line_id, payload FROM bronze_pages)
SELECT line_id, ${silver_columns}
FROM (${records_of_pages})
WHERE NOT ${lacks_required_field}
