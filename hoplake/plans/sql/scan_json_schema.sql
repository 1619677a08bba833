WITH pages AS (SELECT payload FROM bronze_pages)
SELECT * EXCLUDE (kind, record) FROM (${records_of_pages})
