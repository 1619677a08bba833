WITH daily AS (
    SELECT
        id,
        min(brewery_type) AS to_type,
        lag(min(brewery_type)) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_type
    FROM brewery_snapshots
    WHERE id IS NOT NULL AND brewery_type IS NOT NULL
    GROUP BY id, snapshot_date
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS breweries
FROM daily
WHERE from_type <> to_type
GROUP BY ALL
