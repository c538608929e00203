WITH records AS (SELECT * FROM ({{shared/cleaned_lines}}) WHERE dr_no <> 0),
{{shared/loaded_star}}
{{shared/wide_reports}}
