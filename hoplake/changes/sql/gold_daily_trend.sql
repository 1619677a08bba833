WITH series AS (
    SELECT nullif(country, '') AS country, brewery_type, histogram(snapshot_date) AS counts
    FROM brewery_snapshots
    GROUP BY ALL
)
SELECT
    snapshot_date, country, brewery_type,
    coalesce(counts[snapshot_date], 0)::BIGINT AS "count",
    if(previous_date IS NULL, NULL, "count" - coalesce(counts[previous_date], 0)::BIGINT)
        AS count_change,
    count_change / counts[previous_date] AS change_rate
FROM (
    SELECT *, unnest((SELECT list(dates) FROM (${pull_dates}) AS dates), recursive := true)
    FROM series
)
