SELECT row_key AS statusid, label AS statusdesc
FROM ({{repair_dimensions}})
WHERE table_name = 'status'
