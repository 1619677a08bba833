SELECT
    time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(earlier) AS window_start,
    count(*) FILTER (state = 'failed') AS fail,
    count(*) FILTER (state = 'success') AS success
FROM (SELECT DISTINCT *, unnest([0, 15, 30, 45]) AS earlier FROM run_events)
WHERE state IN ('failed', 'success')
GROUP BY window_start
