SELECT *
FROM (SELECT snapshot_date, ${silver_columns} FROM brewery_snapshots)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY country)
