WITH sorted AS (
    SELECT crmcd, count(*) AS reports, list_sort(list((daterptd - dateocc)::INT)) AS delays
    FROM stored_report_crimes JOIN stored_reports USING (dr_no)
    WHERE daterptd >= dateocc
    GROUP BY crmcd
)
SELECT crmcd, reports, list_avg(delays) AS mean_days,
    delays[(reports * 50 + 99) // 100] AS p50_days, delays[(reports * 90 + 99) // 100] AS p90_days,
    delays[(reports * 99 + 99) // 100] AS p99_days, delays[-1] AS max_days
FROM sorted
