-- The newest event of each run.
SELECT dag_run_id, dag_id, execution_date, state, event_time
FROM run_events
QUALIFY row_number() OVER (PARTITION BY dag_run_id ORDER BY event_time DESC, event_id DESC) = 1
