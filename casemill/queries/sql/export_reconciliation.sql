WITH exported AS (
    SELECT dr_no, coalesce(area, 0) AS area, coalesce(time_occ, 0) AS time_occ,
        {{shared/export_dates_and_text}}
    FROM typed_reports
    WHERE dr_no IS NOT NULL
),
compared AS (
    SELECT dr_no, count(e.dr_no) AS export_rows, count(s.dr_no) > 0 AS is_stored,
        concat_ws(',',
            if(bool_or(area IS DISTINCT FROM areaid), 'areaid', NULL),
            if(bool_or(date_occ IS DISTINCT FROM dateocc), 'dateocc', NULL),
            if(bool_or(e.location IS DISTINCT FROM s.location), 'location', NULL),
            if(bool_or(coalesce(status, 'unknown') IS DISTINCT FROM statusid), 'statusid', NULL),
            if(bool_or(time_occ IS DISTINCT FROM timeocc), 'timeocc', NULL)) AS fields
    FROM exported e FULL JOIN stored_reports s USING (dr_no)
    GROUP BY dr_no
)
SELECT dr_no,
    CASE WHEN NOT is_stored THEN 'export_only' WHEN export_rows = 0 THEN 'stored_only'
         WHEN fields = '' THEN 'same' ELSE 'differs' END AS verdict,
    export_rows, if(verdict = 'differs', fields, '') AS differing
FROM compared
