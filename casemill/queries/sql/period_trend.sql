WITH dated AS (
    SELECT grain, date_trunc(grain, dateocc)::DATE AS period_start, dr_no
    FROM (SELECT *, unnest(['day', 'week']) AS grain FROM stored_reports WHERE dateocc IS NOT NULL)
),
calendar AS (
    SELECT grain,
        unnest(generate_series(min(period_start), max(period_start), ('1 ' || grain)::INTERVAL))
            ::DATE AS period_start
    FROM dated
    GROUP BY grain
)
SELECT grain, period_start, count(dr_no) AS reports,
    count(dr_no) - lag(count(dr_no)) OVER (PARTITION BY grain ORDER BY period_start) AS change
FROM calendar LEFT JOIN dated USING (grain, period_start)
GROUP BY grain, period_start
