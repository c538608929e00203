SELECT *, {{shared/features}}
FROM (SELECT DISTINCT {{shared/report_columns}} FROM ({{shared/cleaned_records}}))
