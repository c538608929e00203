SELECT row_key::BIGINT AS weaponid, label AS weapondesc
FROM ({{repair_dimensions}})
WHERE table_name = 'weapons'
