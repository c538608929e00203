WITH daily AS (
    SELECT areaid, dateocc, count(*) AS reports
    FROM stored_reports
    WHERE dateocc IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT d.*, coalesce(sum(p.reports), 0) AS prior
    FROM daily d
    LEFT JOIN daily p ON p.areaid = d.areaid AND p.dateocc BETWEEN d.dateocc - 28 AND d.dateocc - 1
    WHERE d.dateocc >= (SELECT min(dateocc) + 28 FROM daily)
    GROUP BY ALL
)
SELECT areaid, dateocc, reports, prior / 28 AS baseline, reports / nullif(baseline, 0) AS ratio
FROM judged
WHERE reports >= 3 AND 28 * reports >= 3 * prior
