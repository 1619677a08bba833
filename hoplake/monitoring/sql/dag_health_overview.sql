SELECT
    coalesce(dag.dag_id, dag_run.dag_id) AS dag_id,
    dag.dag_id IS NOT NULL AS in_catalog,
    is_active,
    owners,
    count(id) AS runs,
    count(*) FILTER (state = 'success') AS succeeded,
    count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (state IN ('queued', 'running')) AS pending,
    max(execution_date) AS last_execution_date,
    max(execution_date) FILTER (state = 'success') AS last_success_date,
    min(execution_date) FILTER (state IN ('queued', 'running')) AS oldest_pending_date
FROM dag FULL JOIN dag_run ON dag.dag_id = dag_run.dag_id
WHERE coalesce(dag.dag_id, dag_run.dag_id) IS NOT NULL
GROUP BY ALL
