SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS records,
    count(*) FILTER (${lacks_required_field}) AS invalid_records,
    count(*) FILTER (published_at > fetched_at + INTERVAL 10 MINUTES) AS late_records,
    invalid_records = 0 AS passed
FROM (SELECT DISTINCT * FROM brewery_updates)
WHERE NOT is_deleted
GROUP BY hour_start
