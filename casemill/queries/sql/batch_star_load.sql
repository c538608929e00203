WITH records AS ({{shared/accepted_records}}),
{{shared/loaded_star}}
SELECT dr_no, crmcd, c.label AS crmcddesc, c.part1_2, dateocc, areaid, areaname, statusid,
    statusdesc, weaponid, weapondesc
FROM links
LEFT JOIN members c ON c.table_name = 'crimes' AND c.row_key = crmcd::TEXT
LEFT JOIN ({{shared/wide_reports}}) USING (dr_no)
