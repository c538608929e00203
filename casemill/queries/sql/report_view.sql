WITH reports AS (SELECT * FROM stored_reports),
links AS (SELECT * FROM stored_report_crimes),
members AS ({{shared/stored_members}})
{{shared/wide_reports}}
