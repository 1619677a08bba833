WITH dates AS (${pull_dates}),
contents AS (
    SELECT snapshot_date, id, list(DISTINCT fields ORDER BY fields) AS content
    FROM (
        SELECT snapshot_date, id, list_value(*COLUMNS(* EXCLUDE (snapshot_date))) AS fields
        FROM brewery_snapshots
    )
    WHERE id IS NOT NULL
    GROUP BY snapshot_date, id
),
carried AS (
    SELECT next_date AS snapshot_date, id, content AS earlier
    FROM contents JOIN dates USING (snapshot_date)
)
SELECT
    snapshot_date, id, previous_date,
    CASE WHEN earlier IS NULL THEN 'added' WHEN content IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type
FROM (SELECT * FROM contents FULL JOIN carried USING (snapshot_date, id))
JOIN dates USING (snapshot_date)
WHERE previous_date IS NOT NULL AND content IS DISTINCT FROM earlier
