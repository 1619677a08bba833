SELECT ${silver_columns} FROM brewery_records
