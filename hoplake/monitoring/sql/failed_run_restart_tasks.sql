WITH RECURSIVE edges AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY dag_id) AS longest FROM task_edges
),
reached AS (
    SELECT dag_run_id, dag_id, task_id, 0 AS hops FROM task_instance WHERE state = 'failed'
    UNION
    SELECT dag_run_id, dag_id, downstream_task_id, hops + 1
    FROM reached JOIN edges USING (dag_id, task_id)
    WHERE hops < longest
)
SELECT dag_run_id, dag_id, task_id, min(hops) AS hops FROM reached GROUP BY ALL
