WITH kept AS (
    SELECT seq, dr_no, struct_pack({{shared/wire_fields}}) AS fields
    FROM ({{shared/accepted_records}})
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY dr_no ORDER BY seq)
)
SELECT seq AS record_id, dr_no,
    (row_number() OVER (PARTITION BY dr_no ORDER BY seq))::INT AS version_no
FROM kept
