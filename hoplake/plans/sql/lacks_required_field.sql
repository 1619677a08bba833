-- The condition under which a raw record or a silver row is invalid.
(nullif(country, '') IS NULL OR id IS NULL OR state IS NULL OR city IS NULL OR brewery_type IS NULL)
