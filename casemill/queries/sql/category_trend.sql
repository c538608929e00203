WITH dated AS (
    SELECT crmcd, dr_no, year(dateocc) * 12 + month(dateocc) AS month
    FROM stored_report_crimes JOIN stored_reports USING (dr_no)
    WHERE dateocc IS NOT NULL
),
calendar AS (
    SELECT crmcd, unnest((SELECT generate_series(min(month), max(month)) FROM dated)) AS month
    FROM (SELECT DISTINCT crmcd FROM dated)
),
monthly AS (
    SELECT crmcd, month, count(dr_no) AS n
    FROM calendar LEFT JOIN dated USING (crmcd, month)
    GROUP BY ALL
),
fitted AS (
    SELECT crmcd, sum(n)::BIGINT AS reports,
        if(count(*) > 1 AND abs(regr_slope(n, month)) >= 0.0000005, regr_slope(n, month), 0) AS slope
    FROM monthly
    GROUP BY crmcd
)
SELECT crmcd, crmcddesc, reports, slope,
    CASE sign(slope) WHEN 1 THEN 'increasing' WHEN -1 THEN 'decreasing' ELSE 'flat' END AS direction
FROM fitted LEFT JOIN stored_crimes USING (crmcd)
