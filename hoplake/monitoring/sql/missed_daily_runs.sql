WITH runs AS (SELECT *, execution_date::DATE AS run_day FROM dag_run),
due AS (
    SELECT
        dag_id,
        unnest(range(min(run_day), (SELECT max(run_day) FROM runs), INTERVAL 1 DAY))::DATE
            AS run_day
    FROM dag JOIN runs USING (dag_id)
    WHERE schedule_interval = '@daily' AND is_active AND is_paused IS NOT TRUE
    GROUP BY dag_id
)
SELECT dag_id, run_day, count(id) AS runs, count(*) FILTER (state = 'failed') AS failed
FROM due LEFT JOIN runs USING (dag_id, run_day)
GROUP BY dag_id, run_day
HAVING count(*) FILTER (state = 'success') = 0
