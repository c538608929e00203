SELECT row_key::BIGINT AS crmcd, label AS crmcddesc, part1_2
FROM ({{repair_dimensions}})
WHERE table_name = 'crimes'
