WITH pages AS MATERIALIZED (${landed_pages})
SELECT
    url, run_date,
    regexp_replace(payload, '[\r\n]', chr(9), 'g') AS payload,
    CASE WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)::BIGINT END AS elements
FROM pages
WHERE run_date = (SELECT max(run_date) FROM pages)
