WITH records AS ({{shared/cleaned_records}})
SELECT DISTINCT * EXCLUDE (seq) FROM ({{shared/record_members}})
