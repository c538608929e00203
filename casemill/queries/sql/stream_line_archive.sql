SELECT line_id, received_at, received_at::DATE AS received_date, value FROM report_lines
