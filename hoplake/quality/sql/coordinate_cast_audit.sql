SELECT
    nullif(country, '') AS country,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN north IS NULL OR east IS NULL THEN 'unparseable'
        WHEN NOT (north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180) THEN 'out_of_range'
        WHEN north = 0 AND east = 0 THEN 'zero'
        ELSE 'valid'
    END AS verdict,
    count(*) AS records
FROM (
    SELECT *, try_cast(latitude AS DOUBLE) AS north, try_cast(longitude AS DOUBLE) AS east
    FROM brewery_records
)
GROUP BY ALL
