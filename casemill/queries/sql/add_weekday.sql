SELECT dr_no, weekday FROM ({{publish_partitioned_reports}})
