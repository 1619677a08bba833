WITH spelled AS (SELECT id, [country, state, city, brewery_type] AS raw FROM brewery_records),
normalized AS (
    SELECT
        *,
        [
            nullif(regexp_replace(trim(lower(nfc_normalize(part)), ' '), ' +', ' ', 'g'), '')
            FOR part IN raw
        ] AS clean
    FROM spelled
)
SELECT
    clean[1] AS country, clean[2] AS state, clean[3] AS city, clean[4] AS brewery_type,
    count(*) AS records,
    count(DISTINCT id) AS breweries,
    count(DISTINCT raw) AS spellings
FROM normalized
GROUP BY clean
