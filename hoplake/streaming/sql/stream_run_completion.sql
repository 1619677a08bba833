SELECT DISTINCT ON (starts.event_id)
    starts.event_id,
    starts.dag_run_id,
    starts.event_time AS started_at,
    ends.event_time AS ended_at,
    CASE
        WHEN ends.state IS NOT NULL THEN ends.state
        WHEN (SELECT max(event_time) FROM run_events) > starts.event_time + INTERVAL 1 HOUR
            THEN 'overdue'
        ELSE 'open'
    END AS outcome
FROM run_events AS starts
LEFT JOIN run_events AS ends
    ON ends.dag_run_id = starts.dag_run_id
    AND ends.state IN ('success', 'failed')
    AND ends.event_time BETWEEN starts.event_time AND starts.event_time + INTERVAL 1 HOUR
WHERE starts.state = 'running'
ORDER BY starts.event_id, ends.event_time, ends.event_id
