SELECT dr_no, hasweapon FROM ({{publish_partitioned_reports}})
