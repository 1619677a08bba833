-- The newest update of each id.
SELECT *
FROM brewery_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, update_id DESC) = 1
