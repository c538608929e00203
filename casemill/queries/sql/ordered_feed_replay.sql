WITH raw AS (
    SELECT line_id AS seq, NULL AS received_at, {{shared/json_fields}}
    FROM ({{shared/export_objects}})
)
SELECT row_number() OVER (ORDER BY seq) AS position, dr_no, date_occ, crm_cd, status,
    CASE WHEN dr_no = 0 THEN 'rejected'
         WHEN seq = max(seq) OVER (PARTITION BY dr_no) THEN 'current'
         ELSE 'superseded' END AS outcome
FROM ({{shared/clean}})
