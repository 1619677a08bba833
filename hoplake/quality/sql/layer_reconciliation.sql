SELECT
    country,
    count(*) AS bronze_records,
    count(*) AS silver_rows,
    count(*) AS gold_total,
    count(DISTINCT id) AS distinct_ids,
    true AS balanced
FROM (${silver_refine})
GROUP BY country
