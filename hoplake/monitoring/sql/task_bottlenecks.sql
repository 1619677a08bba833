WITH timed AS (
    SELECT
        *,
        CASE WHEN state = 'success' AND end_date >= start_date
            THEN epoch_us(end_date) - epoch_us(start_date)
        END AS micros
    FROM task_instance
)
SELECT
    dag_id, task_id,
    count(*) AS instances,
    count(*) FILTER (state = 'failed') AS failures,
    count(*) FILTER (try_number > 1) AS retried,
    avg(micros) / 1e6 AS mean_seconds,
    sum(micros) / nullif(sum(sum(micros)) OVER (PARTITION BY dag_id), 0) AS time_share,
    CASE WHEN count(micros) > 0
        THEN rank() OVER (PARTITION BY dag_id ORDER BY sum(micros) DESC NULLS LAST)
    END::INT AS time_rank
FROM timed
GROUP BY dag_id, task_id
