WITH before AS (
    FROM (SELECT * REPLACE (latitude::TEXT AS latitude, longitude::TEXT AS longitude)
          FROM (${silver_deduplicate}))
    UNPIVOT INCLUDE NULLS (old FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
after AS (
    FROM (SELECT * REPLACE (latitude::TEXT AS latitude, longitude::TEXT AS longitude)
          FROM (SELECT ${silver_columns} FROM (${winning_updates}) WHERE NOT is_deleted))
    UNPIVOT INCLUDE NULLS (new FOR field_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT
    field_name,
    count(*) AS listings,
    count(*) FILTER (old IS NULL AND new IS NOT NULL) AS filled,
    count(*) FILTER (old IS NOT NULL AND new IS NULL) AS cleared,
    count(*) FILTER (old <> new) AS altered
FROM before JOIN after USING (id, field_name)
GROUP BY field_name
