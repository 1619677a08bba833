SELECT * REPLACE (
    try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude
)
FROM brewery_records
