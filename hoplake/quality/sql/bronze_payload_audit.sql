WITH pages AS (SELECT line_id, payload FROM bronze_pages),
counts AS (
    SELECT line_id, count(*) AS total, count(*) FILTER (${lacks_required_field}) AS invalid
    FROM (${records_of_pages})
    GROUP BY line_id
)
SELECT
    line_id,
    ${payload_kind} AS kind,
    coalesce(total, 0) AS records,
    coalesce(invalid, 0) AS invalid_records
FROM pages LEFT JOIN counts USING (line_id)
