SELECT
    state, city,
    count(*) AS "count",
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share,
    count(*) / sum(count(*)) OVER () AS country_share
FROM brewery_records
WHERE country = 'Veldoria'
GROUP BY state, city
