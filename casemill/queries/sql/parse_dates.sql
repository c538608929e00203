SELECT record_id, date_rptd, date_occ FROM ({{clean_records}})
