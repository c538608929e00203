SELECT areaid, areaname, count(*) AS reports,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS area_rank
FROM stored_reports LEFT JOIN stored_areas USING (areaid)
GROUP BY areaid, areaname
