WITH cells AS (
    SELECT record_id,
        unnest(['dr_no', 'date_occ', 'area', 'crm_cd']) AS field,
        unnest([dr_no, date_occ, area, crm_cd]) AS text,
        unnest([1, 2, 3, 4]) AS position
    FROM raw_reports
),
problems AS (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(text, ''), '[\t-\r ]*') THEN 'missing'
        WHEN if(field = 'date_occ', {{shared/is_unreadable_date}}, {{shared/is_unreadable_integer}})
            THEN 'unreadable'
        END AS problem
    FROM cells
)
SELECT record_id, count(problem) = 0 AS accepted,
    coalesce(string_agg(field || ':' || problem, ',' ORDER BY position), '') AS reasons
FROM problems
GROUP BY record_id
