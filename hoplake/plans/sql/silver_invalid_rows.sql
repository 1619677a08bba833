SELECT
    country, id, state, city, brewery_type, name,
    concat_ws(
        ',',
        CASE WHEN country IS NULL THEN 'country' END,
        CASE WHEN id IS NULL THEN 'id' END,
        CASE WHEN state IS NULL THEN 'state' END,
        CASE WHEN city IS NULL THEN 'city' END,
        CASE WHEN brewery_type IS NULL THEN 'brewery_type' END
    ) AS missing_fields
FROM (SELECT ${silver_columns} FROM brewery_records)
WHERE ${lacks_required_field}
