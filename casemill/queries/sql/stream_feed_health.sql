SELECT date_trunc('hour', c.received_at)::TIMESTAMP AS hour_start, count(*) AS line_count,
    count(*) FILTER (object IS NULL) AS corrupt,
    count(*) FILTER (object IS NOT NULL AND c.dr_no = 0) AS no_key,
    count(*) FILTER (c.dr_no <> 0) AS accepted,
    count(*) FILTER (c.dr_no <> 0 AND c.received_at::DATE - c.date_occ > 30) AS late
FROM ({{shared/parsed_lines}}) JOIN ({{shared/cleaned_lines}}) c USING (seq)
GROUP BY hour_start
