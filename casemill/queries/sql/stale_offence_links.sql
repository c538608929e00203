WITH records AS ({{shared/accepted_records}}),
mentions AS ({{shared/mentions}}),
stale AS (
    (
        SELECT dr_no, crmcd FROM mentions
        UNION SELECT dr_no, crmcd FROM stored_report_crimes SEMI JOIN records USING (dr_no)
    )
    EXCEPT
    SELECT dr_no, crmcd FROM mentions WHERE seq IN (SELECT max(seq) FROM records GROUP BY dr_no)
)
SELECT dr_no, crmcd, count(s.dr_no) > 0 AS was_stored, max(seq) AS last_record_id
FROM stale
LEFT JOIN stored_report_crimes s USING (dr_no, crmcd)
LEFT JOIN mentions USING (dr_no, crmcd)
GROUP BY dr_no, crmcd
