WITH cells AS (
    SELECT *, CASE
        WHEN field LIKE 'date%' THEN 'date'
        WHEN field IN ('lat', 'lon') THEN 'double'
        WHEN regexp_full_match(field, 'area_name|\w+_desc|mocodes|status|location|cross_street')
            THEN 'text'
        ELSE 'integer' END AS kind,
        regexp_full_match(text, '[\t-\r ]*') AS is_blank
    FROM raw_reports UNPIVOT INCLUDE NULLS (text FOR field IN ({{shared/wire_fields}}))
)
SELECT field, count(record_id) AS records,
    count(record_id) FILTER (text IS NULL) AS nulls,
    count(*) FILTER (is_blank) AS blanks,
    count(*) FILTER (NOT is_blank AND CASE kind
        WHEN 'date' THEN {{shared/is_unreadable_date}}
        WHEN 'integer' THEN {{shared/is_unreadable_integer}}
        WHEN 'double' THEN NOT regexp_matches(text, {{shared/double_pattern}})
        END) AS unreadable,
    count(*) FILTER (kind = 'text'
        AND text <> regexp_replace(trim(replace(text, chr(160), ' '), ' '), '[\t-\r ]+', ' ', 'g')
    ) AS tidied
FROM (SELECT unnest(regexp_extract_all('{{shared/wire_fields}}', '\w+')) AS field)
LEFT JOIN cells USING (field)
GROUP BY field
