SELECT dr_no, crmcd, count(*) AS mentions FROM ({{unpivot_codes}}) GROUP BY ALL
