WITH newest AS (${newest_run_events})
SELECT
    id, run.dag_id, run.execution_date,
    if(event_time IS NULL, run.state, newest.state) AS state,
    coalesce(event_time, updated_at) AS updated_at
FROM dag_run AS run
LEFT JOIN newest ON id = dag_run_id AND (updated_at IS NULL OR updated_at < event_time)
UNION ALL
SELECT * FROM newest WHERE dag_run_id NOT IN (SELECT id FROM dag_run)
