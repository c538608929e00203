WITH raw AS (
    SELECT line_id AS seq, NULL AS received_at, {{shared/json_fields}}
    FROM ({{shared/export_objects}})
)
SELECT * FROM ({{shared/clean}}) WHERE dr_no <> 0
