WITH used AS (
    SELECT DISTINCT line_id, received_at, unnest(json_keys(object)) AS json_key
    FROM (SELECT line_id, received_at, {{shared/json_object}} FROM report_lines)
),
expected AS (SELECT column_name FROM (DESCRIBE SELECT {{shared/wire_fields}} FROM raw_reports))
SELECT json_key,
    CASE WHEN json_key IN (FROM expected) THEN 'expected'
        WHEN lower(trim(regexp_replace(json_key, '[^A-Za-z0-9]+', '_', 'g'), '_')) IN (FROM expected)
        THEN 'misspelled' ELSE 'unexpected' END AS kind,
    count(*) AS line_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM used
GROUP BY json_key
