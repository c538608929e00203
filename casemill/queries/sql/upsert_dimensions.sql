WITH records AS ({{shared/accepted_records}}),
incoming AS ({{shared/latest_members}}),
stored AS ({{shared/stored_members}})
SELECT i.*,
    CASE WHEN s.row_key IS NULL THEN 'inserted'
         WHEN s IS NOT DISTINCT FROM i THEN 'unchanged'
         ELSE 'updated' END AS action
FROM incoming i LEFT JOIN stored s ON s.table_name = i.table_name AND s.row_key = i.row_key
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (table_name, row_key)
