SELECT ${silver_columns} FROM (${scan_json_schema})
