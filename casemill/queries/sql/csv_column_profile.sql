WITH cells AS (
    SELECT unnest([{{shared/export_fields}}]) AS text, unnest(range(1, 29))::INT AS position
    FROM ({{csv_scan}})
)
SELECT regexp_extract_all('{{shared/export_fields}}', '\w+')[position] AS column_name, position,
    count(cells.position) AS records, count(text) AS non_null,
    count(DISTINCT text) AS distinct_values,
    CASE WHEN count(text) = 0 THEN 'string'
         WHEN count(text) = count(try_cast(regexp_extract(text, '^[+-]?[0-9]+$') AS BIGINT))
            THEN 'bigint'
         WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
         ELSE 'string' END AS inferred_type
FROM (SELECT range::INT AS position FROM range(1, 29)) LEFT JOIN cells USING (position)
GROUP BY position
