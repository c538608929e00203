WITH records AS ({{shared/accepted_records}}),
days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS as_of
    FROM records
),
standing AS (
    SELECT as_of, dr_no, arg_max(coalesce(status, 'unknown'), seq) AS statusid
    FROM days JOIN records ON received_at::DATE <= as_of
    GROUP BY ALL
)
SELECT as_of, statusid, count(*) AS reports FROM standing GROUP BY ALL
