WITH uses AS (
    SELECT 'area' AS problem, areaid::TEXT AS row_key
    FROM stored_reports ANTI JOIN stored_areas USING (areaid)
    UNION ALL
    SELECT 'status', statusid
    FROM stored_reports ANTI JOIN stored_statuses USING (statusid) WHERE statusid IS NOT NULL
    UNION ALL
    SELECT 'weapon', weaponid::TEXT FROM stored_reports ANTI JOIN stored_weapons USING (weaponid)
    UNION ALL
    SELECT 'crime', crmcd::TEXT FROM stored_report_crimes ANTI JOIN stored_crimes USING (crmcd)
    UNION ALL
    SELECT 'report', dr_no::TEXT FROM stored_report_crimes ANTI JOIN stored_reports USING (dr_no)
    UNION ALL
    SELECT 'no_offence', dr_no::TEXT FROM stored_reports ANTI JOIN stored_report_crimes USING (dr_no)
)
SELECT problem, row_key, count(*) AS affected FROM uses GROUP BY ALL
