WITH uses AS (
    SELECT 'areas' AS table_name, areaid::TEXT AS row_key FROM stored_reports
    UNION ALL SELECT 'status', statusid FROM stored_reports
    UNION ALL SELECT 'weapons', weaponid::TEXT FROM stored_reports
    UNION ALL SELECT 'crimes', crmcd::TEXT FROM stored_report_crimes
)
SELECT members.* EXCLUDE (origin), count(uses.row_key) AS used_by
FROM ({{repair_dimensions}}) members LEFT JOIN uses USING (table_name, row_key)
WHERE origin <> 'placeholder'
GROUP BY ALL
