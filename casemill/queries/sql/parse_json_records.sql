SELECT line_id, {{shared/wire_fields}} FROM ({{shared/parsed_lines}})
