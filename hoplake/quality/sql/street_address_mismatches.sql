SELECT
    id, country, street, address_1,
    CASE
        WHEN address_1 IS NULL THEN 'address_missing'
        WHEN lower(trim(street, ' ')) = lower(trim(address_1, ' ')) THEN 'spelling'
        ELSE 'different'
    END AS kind
FROM brewery_records
WHERE street IS NOT NULL AND street IS DISTINCT FROM address_1
