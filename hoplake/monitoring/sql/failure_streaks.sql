WITH finished AS (
    SELECT
        *,
        count(*) FILTER (state = 'success') OVER in_order AS successes,
        lead(execution_date) OVER in_order AS next_date
    FROM dag_run
    WHERE dag_id IS NOT NULL AND execution_date IS NOT NULL AND state IN ('success', 'failed')
    WINDOW in_order AS (PARTITION BY dag_id ORDER BY execution_date, id)
)
SELECT
    first(id ORDER BY execution_date, id) AS first_run_id,
    dag_id,
    count(*) AS failures,
    min(execution_date) AS first_failed,
    max(execution_date) AS last_failed,
    last(next_date ORDER BY execution_date, id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(first_failed)) / 1e6 AS recovery_seconds
FROM finished
WHERE state = 'failed'
GROUP BY dag_id, successes
