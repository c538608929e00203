WITH raw AS (SELECT *, record_id AS seq FROM raw_reports)
{{shared/clean}}
