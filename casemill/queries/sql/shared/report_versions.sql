-- The relation `records` as rows of the report table.
SELECT * REPLACE (coalesce(statusid, 'unknown') AS statusid)
FROM (SELECT {{shared/report_columns}}, seq FROM records)
