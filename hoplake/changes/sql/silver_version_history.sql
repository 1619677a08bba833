WITH daily AS (
    SELECT DISTINCT ON (id, snapshot_date)
        id, snapshot_date, country, state, city, brewery_type, name
    FROM brewery_snapshots
    WHERE id IS NOT NULL
    ORDER BY ALL
),
stretches AS (
    SELECT
        *,
        pull - row_number() OVER (
            PARTITION BY id, country, state, city, brewery_type, name ORDER BY pull
        ) AS stretch
    FROM daily JOIN (${pull_dates}) USING (snapshot_date)
)
SELECT
    id,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY pull) AS valid_to,
    country, state, city, brewery_type, name
FROM stretches
GROUP BY id, country, state, city, brewery_type, name, stretch
