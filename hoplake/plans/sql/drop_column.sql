SELECT * EXCLUDE (street) FROM brewery_records
