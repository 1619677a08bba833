SELECT count(*) AS invalid_rows FROM brewery_records WHERE ${lacks_required_field}
