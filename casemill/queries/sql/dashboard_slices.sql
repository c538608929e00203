WITH filtered AS (
    SELECT victid, weaponid, areaid::TEXT AS a, coalesce(year(dateocc)::TEXT, 'unknown') AS y,
        {{shared/day_period}} AS p
    FROM stored_reports
)
SELECT coalesce(a, 'all') AS area, coalesce(y, 'all') AS year, coalesce(p, 'all') AS dayperiod,
    count(*) AS reports, count(*) FILTER (weaponid <> 0) AS with_weapon,
    count(DISTINCT victid) FILTER (victid <> 0) AS victims
FROM filtered
GROUP BY CUBE (a, y, p)
HAVING count(*) > 0
