-- A chain with more steps than the run has tasks can only come from a cycle.
WITH RECURSIVE steps AS (
    SELECT
        dag_run_id, dag_id, task_id,
        greatest(epoch_us(end_date) - epoch_us(start_date), 0) AS weight,
        count(*) OVER run AS tasks,
        sum(weight) OVER run AS total
    FROM task_instance
    WINDOW run AS (PARTITION BY dag_run_id, dag_id)
),
chains AS (
    SELECT *, 1 AS size FROM steps
    UNION
    SELECT steps.* REPLACE (chains.weight + steps.weight AS weight), size + 1
    FROM chains
    JOIN task_edges USING (dag_id, task_id)
    JOIN steps ON steps.dag_run_id = chains.dag_run_id AND steps.dag_id = chains.dag_id
        AND steps.task_id = downstream_task_id
    WHERE size <= chains.tasks
)
SELECT
    dag_run_id, dag_id, tasks,
    total / 1e6 AS work_seconds,
    CASE WHEN max(size) <= tasks THEN max(weight) / 1e6 END AS critical_seconds
FROM chains
GROUP BY dag_run_id, dag_id, tasks, total
