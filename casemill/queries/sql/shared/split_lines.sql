-- The non-empty export lines with their unquoted `fields`.
SELECT *, list_transform(
    regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
) AS fields
FROM export_lines
WHERE value <> ''
