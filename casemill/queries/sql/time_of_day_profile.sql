SELECT timeocc // 100 AS hour, {{shared/day_period}} AS dayperiod, count(*) AS reports,
    count(*) / (SELECT count(*) FROM stored_reports) AS share
FROM stored_reports
GROUP BY hour, dayperiod
