SELECT line_id, value,
    CASE WHEN regexp_full_match(value, '[\t-\r ]*') THEN 'blank'
         WHEN object IS NULL THEN 'corrupt'
         WHEN regexp_full_match(coalesce(parsed.dr_no, ''), '[\t-\r ]*') THEN 'missing_dr_no'
         ELSE 'bad_dr_no' END AS reason
FROM ({{shared/parsed_lines}}) parsed JOIN ({{shared/cleaned_lines}}) cleaned USING (seq)
WHERE cleaned.dr_no = 0
