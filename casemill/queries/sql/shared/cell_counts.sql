SELECT {{shared/cell}}, count(*) AS reports
FROM stored_reports
WHERE {{shared/is_located}}
GROUP BY ALL
