WITH stored AS (SELECT dr_no, coalesce(statusid, 'unknown') AS stored_status FROM stored_reports),
steps AS (
    SELECT seq AS record_id, dr_no,
        coalesce(lag(coalesce(status, 'unknown')) OVER history, stored_status) AS old_status,
        coalesce(status, 'unknown') AS new_status, received_at AS changed_at
    FROM ({{shared/accepted_records}}) LEFT JOIN stored USING (dr_no)
    WINDOW history AS (PARTITION BY dr_no ORDER BY seq)
)
SELECT *, (row_number() OVER (PARTITION BY dr_no ORDER BY record_id))::INT AS change_no
FROM steps
WHERE old_status <> new_status
