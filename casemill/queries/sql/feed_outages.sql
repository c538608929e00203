WITH arrivals AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_since, received_at AS resumed_at
    FROM report_lines
)
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_since)) // 60000000 AS minutes
FROM arrivals
WHERE resumed_at > silent_since + INTERVAL 3 HOUR
