SELECT seq AS record_id, {{shared/wire_fields}} FROM ({{shared/cleaned_records}})
