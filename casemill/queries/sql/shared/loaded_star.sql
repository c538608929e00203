-- The relations `members`, `reports` and `links` after loading the relation `records`.
incoming_members AS ({{shared/latest_members}}),
members AS (
    SELECT * FROM incoming_members
    UNION ALL
    SELECT * EXCLUDE (origin)
    FROM ({{shared/repaired_members}}) ANTI JOIN incoming_members USING (table_name, row_key)
),
incoming_reports AS ({{shared/latest_reports}}),
reports AS (
    SELECT * FROM incoming_reports
    UNION ALL
    SELECT * FROM stored_reports ANTI JOIN incoming_reports USING (dr_no)
),
links AS (
    SELECT dr_no, crmcd FROM stored_report_crimes
    UNION
    SELECT dr_no, crmcd FROM ({{shared/mentions}})
)
