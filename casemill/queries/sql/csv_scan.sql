SELECT * EXCLUDE (field_count) FROM ({{shared/csv_records}})
