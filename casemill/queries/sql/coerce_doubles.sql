SELECT record_id, lat, lon FROM ({{clean_records}})
