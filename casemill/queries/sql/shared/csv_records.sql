-- The export records by position, as text, after their number of fields.
SELECT * FROM (
    SELECT len(f), f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12],
        f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23], f[24], f[25],
        f[26], f[27], f[28]
    FROM (
        SELECT list_transform(fields, lambda field: nullif(field, '')) AS f
        FROM ({{shared/split_lines}})
        WHERE line_no > 1
    )
) AS named(field_count, {{shared/export_fields}})
