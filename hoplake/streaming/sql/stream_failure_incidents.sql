WITH failures AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (PARTITION BY dag_id ORDER BY event_time, event_id) AS gap
    FROM (SELECT DISTINCT * FROM run_events)
    WHERE state = 'failed' AND dag_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 6 HOURS) OVER (PARTITION BY dag_id ORDER BY event_time)
            AS incident
    FROM failures
)
SELECT
    dag_id,
    min(event_time) AS first_failure,
    max(event_time) AS last_failure,
    count(*) AS failures,
    count(DISTINCT dag_run_id) AS runs
FROM numbered
GROUP BY dag_id, incident
