COLUMNS(* EXCLUDE (date_rptd, date_occ, lat, lon))
