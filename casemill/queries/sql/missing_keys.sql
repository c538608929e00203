WITH records AS ({{shared/cleaned_records}}),
mentions AS ({{shared/mentions}})
(
    SELECT 'areas' AS table_name, area::TEXT AS row_key FROM records
    UNION SELECT 'status', status FROM records
    UNION SELECT 'weapons', weapon_used_cd::TEXT FROM records
    UNION SELECT 'crimes', crmcd::TEXT FROM mentions
    UNION SELECT 'crimereports', dr_no::TEXT FROM mentions
)
EXCEPT SELECT table_name, row_key FROM ({{shared/stored_members}})
EXCEPT SELECT 'crimereports', dr_no::TEXT FROM stored_reports
