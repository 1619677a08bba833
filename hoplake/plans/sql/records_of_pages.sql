-- The records in the relation `pages`, each with its JSON text and the other columns of its page.
SELECT
    *,
    record ->> 'country' AS country, record ->> 'id' AS id, record ->> 'name' AS name,
    record ->> 'brewery_type' AS brewery_type, record ->> 'state_province' AS state_province,
    record ->> 'state' AS state, record ->> 'city' AS city, record ->> 'street' AS street,
    record ->> 'address_1' AS address_1, record ->> 'address_2' AS address_2,
    record ->> 'address_3' AS address_3, record ->> 'postal_code' AS postal_code,
    record ->> 'phone' AS phone, record ->> 'website_url' AS website_url,
    record ->> 'latitude' AS latitude, record ->> 'longitude' AS longitude
FROM (
    SELECT
        * EXCLUDE (payload),
        unnest(CASE kind
            WHEN 'blank' THEN []::JSON[]
            WHEN 'array' THEN json_extract(payload, '$[*]')
            WHEN 'object' THEN [payload::JSON]
            ELSE ['{}'::JSON]
        END) AS record
    FROM (SELECT *, ${payload_kind} AS kind FROM pages)
)
