WITH records AS ({{shared/cleaned_records}})
SELECT dr_no, crmcd FROM ({{shared/mentions}})
