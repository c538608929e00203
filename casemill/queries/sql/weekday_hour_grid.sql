WITH timed AS (
    SELECT dr_no, areaid, dayname(dateocc) AS weekday, timeocc // 100 AS hour
    FROM stored_reports
    WHERE dateocc IS NOT NULL AND {{shared/is_clock_time}}
),
week AS (SELECT DISTINCT areaid, unnest(range(168))::INT AS slot FROM timed),
grid AS (
    SELECT areaid, dayname(DATE '2024-01-01' + slot // 24) AS weekday, slot % 24 AS hour FROM week
)
SELECT areaid, weekday, hour, count(dr_no) AS reports,
    count(dr_no) / sum(count(dr_no)) OVER (PARTITION BY areaid) AS share
FROM grid LEFT JOIN timed USING (areaid, weekday, hour)
GROUP BY areaid, weekday, hour
