-- The relation `reports` with its features, its labels from `members` and its codes from `links`.
SELECT r.*, {{shared/features}},
    a.label AS areaname, s.label AS statusdesc, w.label AS weapondesc,
    coalesce(
        (SELECT string_agg(crmcd, ',' ORDER BY crmcd) FROM links l WHERE l.dr_no = r.dr_no), ''
    ) AS crmcds
FROM reports r
LEFT JOIN members a ON a.table_name = 'areas' AND a.row_key = r.areaid::TEXT
LEFT JOIN members s ON s.table_name = 'status' AND s.row_key = r.statusid
LEFT JOIN members w ON w.table_name = 'weapons' AND w.row_key = r.weaponid::TEXT
