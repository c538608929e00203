WITH counts AS (
    SELECT areaid, crmcd, count(*) AS reports
    FROM stored_report_crimes JOIN stored_reports USING (dr_no)
    GROUP BY ALL
)
SELECT areaid, crmcd, crmcddesc,
    (row_number() OVER (PARTITION BY areaid ORDER BY reports DESC, crmcd))::INT AS position,
    reports, reports / sum(reports) OVER (PARTITION BY areaid) AS share,
    share / (sum(reports) OVER (PARTITION BY crmcd) / sum(reports) OVER ()) AS quotient
FROM counts LEFT JOIN stored_crimes USING (crmcd)
QUALIFY position <= 5
