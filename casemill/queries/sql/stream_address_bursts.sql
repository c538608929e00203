WITH arrivals AS (
    SELECT {{shared/address}} AS address, dr_no, received_at,
        received_at > lag(received_at) OVER (PARTITION BY address ORDER BY received_at)
            + INTERVAL 72 HOURS AS follows_gap
    FROM ({{shared/accepted_records}})
    WHERE address IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY address ORDER BY received_at) AS n
    FROM arrivals
)
SELECT address, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS records,
    count(DISTINCT dr_no) AS reports
FROM sessions
GROUP BY address, n
HAVING reports >= 3
