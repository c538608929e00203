WITH numbered AS (
    SELECT dr_no, seq, received_at, coalesce(status, 'unknown') AS statusid,
        row_number() OVER (PARTITION BY dr_no ORDER BY seq)
            - row_number() OVER (PARTITION BY dr_no, statusid ORDER BY seq) AS island
    FROM ({{shared/accepted_records}})
),
periods AS (
    SELECT dr_no, statusid, min(seq) AS seq, count(*) AS records,
        arg_min(received_at, seq) AS valid_from
    FROM numbered
    GROUP BY dr_no, statusid, island
)
SELECT dr_no, (row_number() OVER history)::INT AS version_no, statusid, records, valid_from,
    lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM periods
WINDOW history AS (PARTITION BY dr_no ORDER BY seq)
