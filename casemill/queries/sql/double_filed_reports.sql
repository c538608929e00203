WITH filings AS (
    SELECT dr_no, victid, dateocc, {{shared/address}} AS address, crmcd,
        timeocc // 100 * 60 + timeocc % 100 AS minute
    FROM stored_reports JOIN stored_report_crimes USING (dr_no)
    WHERE victid <> 0 AND {{shared/is_clock_time}}
)
SELECT a.dr_no, min(b.dr_no) AS original_dr_no, count(DISTINCT b.dr_no) AS matches
FROM filings a JOIN filings b USING (victid, dateocc, address, crmcd)
WHERE b.dr_no < a.dr_no AND abs(a.minute - b.minute) <= 30
GROUP BY a.dr_no
