WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY crmcd) AS reports
    FROM (SELECT DISTINCT * FROM stored_report_crimes)
)
SELECT a.crmcd AS crmcd_a, b.crmcd AS crmcd_b, count(*) AS together,
    a.reports AS reports_a, b.reports AS reports_b,
    count(*) * (SELECT count(DISTINCT dr_no) FROM links) / (a.reports * b.reports) AS lift
FROM links a JOIN links b ON a.dr_no = b.dr_no AND a.crmcd < b.crmcd
GROUP BY a.crmcd, b.crmcd, a.reports, b.reports
