WITH winners AS (${winning_updates})
SELECT ${silver_columns} FROM brewery_records ANTI JOIN winners USING (id)
UNION ALL
SELECT ${silver_columns} FROM winners WHERE NOT is_deleted
