SELECT DISTINCT status AS statusid, status_desc AS statusdesc FROM ({{shared/cleaned_records}})
