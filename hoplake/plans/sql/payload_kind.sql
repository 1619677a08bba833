-- What the column `payload` holds.
CASE
    WHEN regexp_full_match(payload, '\s*') THEN 'blank'
    WHEN NOT json_valid(payload) THEN 'broken'
    WHEN json_type(payload) = 'OBJECT' THEN 'object'
    WHEN json_type(payload) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(payload, '$[*]'))
        THEN 'array'
    ELSE 'wrong_shape'
END
