SELECT dag_id, execution_date, state
FROM dag_run
WHERE dag_id IS NOT NULL
QUALIFY execution_date = max(execution_date) OVER (PARTITION BY dag_id)
