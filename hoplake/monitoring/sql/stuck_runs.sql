SELECT
    id, dag_id, state,
    coalesce(start_date, queued_at) AS pending_since,
    (epoch_us((SELECT max(updated_at) FROM dag_run)) - epoch_us(pending_since)) / 1e6
        AS pending_seconds,
    p95_seconds
FROM dag_run LEFT JOIN (${run_duration_percentiles}) USING (dag_id)
WHERE state IN ('queued', 'running') AND pending_seconds > greatest(3600, 3 * p95_seconds)
