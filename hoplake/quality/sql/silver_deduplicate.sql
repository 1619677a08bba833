WITH kept AS (
    SELECT *
    FROM (SELECT *, list_value(*COLUMNS(*)) AS fields FROM brewery_records)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY list_count(fields) DESC, fields) = 1
)
SELECT ${silver_columns} FROM kept
