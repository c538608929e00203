WITH records AS (SELECT *, {{shared/address}} AS address FROM ({{shared/accepted_records}})),
stored AS (SELECT dr_no, victid, {{shared/address}} AS address FROM stored_reports)
SELECT seq AS record_id, dr_no, areaname, crmcddesc,
    (SELECT count(*) FROM stored s WHERE s.victid = nullif(r.victid, 0) AND s.dr_no <> r.dr_no)
        AS victim_reports,
    (SELECT count(*) FROM stored s WHERE s.address = r.address AND s.dr_no <> r.dr_no)
        AS address_reports
FROM records r LEFT JOIN stored_areas ON areaid = area LEFT JOIN stored_crimes ON crmcd = crm_cd
