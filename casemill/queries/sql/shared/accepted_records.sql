SELECT * FROM ({{shared/cleaned_records}}) WHERE dr_no <> 0
