SELECT dr_no, year, month FROM ({{publish_partitioned_reports}})
