WITH records AS ({{shared/accepted_records}}),
incoming AS (
    SELECT dr_no, coalesce(strftime(dateocc, '%Y-%m'), 'unknown') AS new_month
    FROM ({{shared/latest_reports}})
),
stored AS (
    SELECT dr_no, coalesce(strftime(dateocc, '%Y-%m'), 'unknown') AS old_month FROM stored_reports
),
moves AS (SELECT * FROM stored FULL JOIN incoming USING (dr_no)),
months AS (SELECT old_month AS month_key FROM stored UNION SELECT new_month FROM incoming)
SELECT month_key,
    count(*) FILTER (old_month = month_key) AS reports_before,
    count(*) FILTER (coalesce(new_month, old_month) = month_key) AS reports_after,
    count(*) FILTER (old_month = month_key AND new_month <> month_key) AS moved_out,
    count(new_month) > 0 AS rewritten
FROM months JOIN moves ON month_key IN (old_month, new_month)
GROUP BY month_key
