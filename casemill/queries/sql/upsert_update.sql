SELECT * EXCLUDE (action) FROM ({{upsert_reports}})
