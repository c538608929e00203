WITH dated AS (
    SELECT dr_no, areaid, date_trunc('month', dateocc)::DATE AS month_start
    FROM stored_reports
    WHERE dateocc IS NOT NULL
),
calendar AS (
    SELECT areaid, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated
    ))::DATE AS month_start
    FROM (SELECT DISTINCT areaid FROM dated)
),
monthly AS (
    SELECT areaid, month_start, count(dr_no) AS reports,
        (sum(count(dr_no)) OVER (PARTITION BY areaid, year(month_start) ORDER BY month_start))
            ::BIGINT AS year_to_date
    FROM calendar LEFT JOIN dated USING (areaid, month_start)
    GROUP BY areaid, month_start
)
SELECT m.*, b.reports AS reports_year_before, b.year_to_date AS year_to_date_before,
    (m.reports - b.reports) / nullif(b.reports, 0) AS growth
FROM monthly m
LEFT JOIN monthly b ON b.areaid = m.areaid AND b.month_start = m.month_start - INTERVAL 1 YEAR
