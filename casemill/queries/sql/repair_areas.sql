SELECT row_key::BIGINT AS areaid, label AS areaname
FROM ({{repair_dimensions}})
WHERE table_name = 'areas'
