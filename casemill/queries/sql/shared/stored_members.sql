SELECT 'areas' AS table_name, areaid::TEXT AS row_key, areaname AS label, NULL::TEXT AS part1_2
FROM stored_areas
UNION ALL SELECT 'status', statusid, statusdesc, NULL FROM stored_statuses
UNION ALL SELECT 'weapons', weaponid::TEXT, weapondesc, NULL FROM stored_weapons
UNION ALL SELECT 'crimes', crmcd::TEXT, crmcddesc, part1_2 FROM stored_crimes
