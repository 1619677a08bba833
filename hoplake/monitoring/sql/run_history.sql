SELECT id, dag_id, execution_date, state
FROM dag_run
WHERE execution_date
    BETWEEN TIMESTAMP '2025-02-05 08:04:20.290' AND TIMESTAMP '2025-02-13 08:04:20.290'
