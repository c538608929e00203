WITH records AS ({{shared/accepted_records}}),
incoming AS ({{shared/latest_reports}})
SELECT i.*,
    CASE WHEN s.dr_no IS NULL THEN 'inserted'
         WHEN s IS NOT DISTINCT FROM i THEN 'unchanged'
         ELSE 'updated' END AS action
FROM incoming i LEFT JOIN stored_reports s ON s.dr_no = i.dr_no
UNION ALL
SELECT *, 'kept' FROM stored_reports ANTI JOIN incoming USING (dr_no)
