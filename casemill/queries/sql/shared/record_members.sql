-- The codes and labels that the relation `records` sends.
SELECT 'areas' AS table_name, area::TEXT AS row_key, area_name AS label, NULL::BIGINT AS part1_2, seq
FROM records
UNION ALL SELECT 'status', status, status_desc, NULL, seq FROM records
UNION ALL SELECT 'weapons', weapon_used_cd::TEXT, weapon_desc, NULL, seq FROM records
UNION ALL SELECT 'crimes', crm_cd::TEXT, crm_cd_desc, part_1_2, seq FROM records
