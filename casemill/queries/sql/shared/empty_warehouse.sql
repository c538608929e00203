-- Hides the rows of the stored tables from the rest of the statement.
stored_reports AS (SELECT * FROM main.stored_reports LIMIT 0),
stored_report_crimes AS (SELECT * FROM main.stored_report_crimes LIMIT 0),
stored_areas AS (SELECT * FROM main.stored_areas LIMIT 0),
stored_statuses AS (SELECT * FROM main.stored_statuses LIMIT 0),
stored_weapons AS (SELECT * FROM main.stored_weapons LIMIT 0),
stored_crimes AS (SELECT * FROM main.stored_crimes LIMIT 0)
