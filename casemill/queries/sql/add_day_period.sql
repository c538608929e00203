SELECT dr_no, dayperiod FROM ({{publish_partitioned_reports}})
