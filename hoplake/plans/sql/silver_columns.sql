-- The select list that turns a raw record into a silver row.
nullif(country, '') AS country, id, name, brewery_type, state_province, state, city,
address_1, address_2, address_3, postal_code, phone, website_url,
try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude
