SELECT
    zoom,
    floor(latitude * pow(2, zoom))::INT AS cell_y,
    floor(longitude * pow(2, zoom))::INT AS cell_x,
    count(*) AS "count"
FROM (SELECT *, unnest([0, 3, 6]) AS zoom FROM (${located_records}))
GROUP BY ALL
