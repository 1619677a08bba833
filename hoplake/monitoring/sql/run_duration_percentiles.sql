SELECT
    dag_id,
    count(*) AS runs,
    avg(duration) AS mean_seconds,
    list(duration ORDER BY duration)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(duration ORDER BY duration)[(count(*) * 95 + 99) // 100] AS p95_seconds,
    max(duration) AS max_seconds,
    avg(epoch_us(start_date) - epoch_us(queued_at)) FILTER (queued_at <= start_date) / 1e6
        AS mean_wait_seconds
FROM (SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS duration FROM dag_run)
WHERE state = 'success' AND dag_id IS NOT NULL AND duration >= 0
GROUP BY dag_id
