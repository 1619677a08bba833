WITH pieces AS (
    SELECT
        start_date, end_date,
        unnest(range(date_trunc('hour', start_date), end_date, INTERVAL 1 HOUR)) AS hour_start
    FROM dag_run
    WHERE end_date > start_date
),
steps AS (
    SELECT hour_start, greatest(start_date, hour_start) AS moment, 1 AS step FROM pieces
    UNION ALL
    SELECT hour_start, end_date, -1 FROM pieces
),
levels AS (SELECT *, sum(step) OVER (PARTITION BY hour_start ORDER BY moment) AS active FROM steps)
SELECT
    hour_start,
    count(*) FILTER (step = 1) AS active_runs,
    max(active)::BIGINT AS peak_runs,
    first(moment ORDER BY active DESC, moment) AS peak_at
FROM levels
GROUP BY hour_start
