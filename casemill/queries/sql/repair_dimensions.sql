WITH records AS ({{shared/accepted_records}})
SELECT * FROM ({{shared/repaired_members}})
