SELECT
    snapshot_date, country,
    sum("count")::BIGINT AS records,
    (max(sum("count")) OVER (
        PARTITION BY country ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ))::BIGINT AS expected_records
FROM (${gold_daily_trend})
GROUP BY snapshot_date, country
QUALIFY records * 2 < expected_records
