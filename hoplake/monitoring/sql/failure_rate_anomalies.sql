WITH days AS (
    SELECT
        execution_date::DATE AS run_day,
        count(*) AS finished,
        count(*) FILTER (state = 'failed') AS failed
    FROM dag_run
    WHERE execution_date IS NOT NULL AND state IN ('success', 'failed')
    GROUP BY ALL
)
SELECT
    *,
    failed / finished AS fail_rate,
    sum(failed) OVER week_before / sum(finished) OVER week_before AS baseline_rate,
    coalesce(fail_rate > 2 * baseline_rate, false) AS is_anomaly
FROM days
WINDOW week_before AS (
    ORDER BY run_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
