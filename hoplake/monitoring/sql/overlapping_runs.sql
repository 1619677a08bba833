WITH spans AS (
    SELECT
        id, dag_id, start_date,
        state = 'running' AND end_date IS NULL AS is_open,
        CASE
            WHEN is_open THEN (SELECT max(updated_at) FROM dag_run)
            WHEN end_date >= start_date THEN end_date
        END AS lasts_until
    FROM dag_run
    WHERE dag_id IS NOT NULL AND start_date IS NOT NULL
),
successive AS (
    SELECT *, lead(spans) OVER (PARTITION BY dag_id ORDER BY start_date, id) AS successor
    FROM spans
)
SELECT
    id, dag_id,
    successor.id AS next_run_id,
    greatest(
        epoch_us(least(lasts_until, successor.lasts_until)) - epoch_us(successor.start_date), 0
    ) / 1e6 AS overlap_seconds
FROM successive
WHERE successor IS NOT NULL AND (is_open OR successor.start_date < lasts_until)
