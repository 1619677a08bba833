SELECT ${silver_columns}, update_id, fetched_at FROM (${winning_updates}) WHERE NOT is_deleted
