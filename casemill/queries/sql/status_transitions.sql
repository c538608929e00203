WITH periods AS ({{report_status_history}})
SELECT old.statusid AS old_status, new.statusid AS new_status, count(*) AS moves,
    avg(new.valid_from::DATE - old.valid_from::DATE) AS mean_days,
    count(*) / sum(count(*)) OVER (PARTITION BY old.statusid) AS share
FROM periods old JOIN periods new ON new.dr_no = old.dr_no AND new.version_no = old.version_no + 1
GROUP BY old.statusid, new.statusid
