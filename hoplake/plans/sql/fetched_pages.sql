-- The end of every request in the recording.
WITH answers AS (
    SELECT
        run_date, url, body,
        CASE WHEN coalesce(elapsed_ms, 0) <= 5000 THEN status END AS status,
        row_number() OVER (PARTITION BY run_date, url ORDER BY response_id) AS attempts
    FROM api_responses
),
calls AS (SELECT DISTINCT run_date, url, unnest([1, 2, 3]) AS attempts FROM api_responses)
SELECT
    run_date, url, calls.attempts, status, body AS payload,
    CASE
        WHEN status IS NULL OR status >= 400 THEN 'exhausted'
        WHEN status <> 200 THEN 'bad_status'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
        ELSE 'fetched'
    END AS outcome
FROM calls LEFT JOIN answers USING (run_date, url, attempts)
WHERE status < 400 OR calls.attempts = 3
QUALIFY row_number() OVER (PARTITION BY run_date, url ORDER BY calls.attempts) = 1
