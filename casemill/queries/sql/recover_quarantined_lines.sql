WITH first_reading AS ({{shared/cleaned_lines}}),
held AS (
    SELECT line_id, received_at, {{shared/json_object}}
    FROM report_lines
    WHERE line_id IN (SELECT seq FROM first_reading WHERE dr_no = 0)
),
mended AS (
    SELECT line_id, received_at, json_group_object(
        lower(trim(regexp_replace(entry.key, '[^A-Za-z0-9]+', '_', 'g'), '_')), entry.value
    ) AS object
    FROM held, json_each(held.object) AS entry
    GROUP BY line_id, received_at
),
recovered AS (
    WITH raw AS (SELECT line_id AS seq, received_at, {{shared/json_fields}} FROM mended)
    SELECT * FROM ({{shared/clean}}) WHERE dr_no <> 0
),
records AS (SELECT * FROM first_reading WHERE dr_no <> 0 UNION ALL BY NAME SELECT * FROM recovered),
{{shared/loaded_star}}
SELECT line_id,
    CASE WHEN seq IS NULL THEN 'rejected'
         WHEN seq IN (SELECT max(seq) FROM records GROUP BY dr_no) THEN 'applied'
         ELSE 'superseded' END AS outcome,
    dr_no, dateocc, statusid, areaname, crmcds
FROM held
LEFT JOIN (SELECT seq, dr_no FROM recovered) ON seq = line_id
LEFT JOIN ({{shared/wide_reports}}) USING (dr_no)
