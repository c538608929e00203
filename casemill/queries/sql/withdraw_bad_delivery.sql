WITH accepted AS (
    SELECT *, coalesce(date_trunc('month', received_at) = '2024-06-01', false) AS is_withdrawn
    FROM ({{shared/cleaned_lines}})
    WHERE dr_no <> 0
),
records AS (SELECT * EXCLUDE (is_withdrawn) FROM accepted WHERE NOT is_withdrawn),
{{shared/loaded_star}},
named AS (
    SELECT dr_no, count(*) FILTER (is_withdrawn) AS withdrawn_lines,
        arg_max(is_withdrawn, seq) AS lost_last,
        flatten(list([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4])) AS codes
    FROM accepted
    GROUP BY dr_no
    HAVING withdrawn_lines > 0
),
linked AS (SELECT dr_no, list(crmcd) AS kept FROM links GROUP BY dr_no)
SELECT dr_no, withdrawn_lines,
    CASE WHEN crmcds IS NULL THEN 'removed' WHEN lost_last THEN 'reverted' ELSE 'kept' END
        AS action,
    dateocc, statusid, areaname, len(coalesce(kept, [])) AS links,
    len(list_distinct([c FOR c IN codes IF c <> 0 AND c NOT IN coalesce(kept, [])]))
        AS links_removed
FROM named LEFT JOIN ({{shared/wide_reports}}) USING (dr_no) LEFT JOIN linked USING (dr_no)
