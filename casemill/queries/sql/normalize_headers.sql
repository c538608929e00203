SELECT *,
    lower(trim(regexp_replace(raw_name, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS name,
    replace(raw_name, ' ', '-') AS hyphen_name
FROM (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS raw_name
    FROM ({{shared/split_lines}})
    WHERE line_no = 1
)
