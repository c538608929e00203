WITH offences AS (
    SELECT coalesce(part1_2, 'unknown') AS part1_2, crmcd, weaponid
    FROM stored_report_crimes JOIN stored_reports USING (dr_no) LEFT JOIN stored_crimes USING (crmcd)
)
SELECT (grouping(part1_2) + grouping(crmcd))::INT AS level, part1_2, crmcd,
    count(*) AS offences, count(*) FILTER (weaponid <> 0) AS with_weapon
FROM offences
GROUP BY ROLLUP (part1_2, crmcd)
HAVING count(*) > 0
