SELECT crmcd, crmcddesc, count(*) AS reports,
    (row_number() OVER (ORDER BY count(*) DESC, crmcd))::INT AS position
FROM stored_report_crimes LEFT JOIN stored_crimes USING (crmcd)
GROUP BY crmcd, crmcddesc
QUALIFY position <= 10
