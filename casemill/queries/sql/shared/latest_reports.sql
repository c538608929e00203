SELECT * EXCLUDE (seq)
FROM ({{shared/report_versions}})
QUALIFY seq = max(seq) OVER (PARTITION BY dr_no)
