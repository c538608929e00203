SELECT DISTINCT area AS areaid, area_name AS areaname FROM ({{shared/cleaned_records}})
