-- Each export record as a JSON `object`, keyed by its own file's headings.
WITH headings AS ({{normalize_headers}}),
lines AS (
    SELECT * FROM ({{shared/split_lines}})
    WHERE line_no > 1 AND file_name IN (SELECT file_name FROM export_lines WHERE line_no = 1)
),
cells AS (
    SELECT line_id, file_name, unnest(fields) AS text, generate_subscripts(fields, 1) AS position
    FROM lines
),
pairs AS (
    SELECT line_id, name, arg_max(text, position) AS text, max(position) AS position
    FROM cells JOIN headings USING (file_name, position)
    WHERE text <> ''
    GROUP BY ALL
),
objects AS (
    SELECT line_id, to_json(map_from_entries(list((name, text) ORDER BY position))) AS object
    FROM pairs
    GROUP BY line_id
)
SELECT line_id, file_name, coalesce(object::TEXT, '{}') AS object
FROM lines LEFT JOIN objects USING (line_id)
