SELECT line_id, received_at, {{shared/wire_fields}}
FROM ({{shared/parsed_lines}})
WHERE object IS NOT NULL
