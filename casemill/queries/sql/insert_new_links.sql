WITH records AS ({{shared/accepted_records}}),
incoming AS (SELECT DISTINCT dr_no, crmcd FROM ({{shared/mentions}}))
SELECT dr_no, crmcd,
    CASE WHEN s.dr_no IS NULL THEN 'inserted' WHEN i.dr_no IS NULL THEN 'kept'
         ELSE 'ignored' END AS action
FROM incoming i FULL JOIN (SELECT DISTINCT * FROM stored_report_crimes) s USING (dr_no, crmcd)
