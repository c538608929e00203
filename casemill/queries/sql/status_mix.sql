SELECT crmcd, year(dateocc)::INT AS year, count(*) AS reports,
    count(*) FILTER (statusid = 'OP') AS still_open,
    count(*) FILTER (statusid = 'AR') AS arrested,
    count(*) FILTER (statusid = 'CT') AS cited,
    count(*) FILTER (statusid = 'YR') AS referred,
    count(*) FILTER (statusid IN ('WD', 'NF')) AS dropped,
    count(*) FILTER (coalesce(statusid, '') NOT IN ('OP', 'AR', 'CT', 'YR', 'WD', 'NF')) AS other,
    arrested / reports AS arrest_rate
FROM stored_report_crimes JOIN stored_reports USING (dr_no)
WHERE dateocc IS NOT NULL
GROUP BY crmcd, year
