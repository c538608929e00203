SELECT *, line_id AS seq, {{shared/json_fields}}
FROM (SELECT *, {{shared/json_object}} FROM report_lines)
