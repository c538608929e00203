SELECT dr_no, isweekend FROM ({{publish_partitioned_reports}})
