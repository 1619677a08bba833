-- The snapshot dates, numbered, each with the one before and the one after.
SELECT
    snapshot_date,
    row_number() OVER by_date AS pull,
    lag(snapshot_date) OVER by_date AS previous_date,
    lead(snapshot_date) OVER by_date AS next_date
FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots)
WINDOW by_date AS (ORDER BY snapshot_date)
