SELECT * FROM stored_reports
UNION ALL
SELECT * EXCLUDE (action) FROM ({{upsert_reports}}) WHERE action = 'inserted'
