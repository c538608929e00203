WITH records AS (SELECT * FROM ({{shared/cleaned_lines}}) WHERE dr_no <> 0),
{{shared/loaded_star}},
items AS (
    SELECT weaponid, unnest(['area', 'status', 'dayperiod', 'day', 'week']) AS panel,
        unnest([areaid::TEXT, statusid, {{shared/day_period}}, dateocc::TEXT,
            date_trunc('week', dateocc)::DATE::TEXT]) AS item
    FROM reports
    UNION ALL
    SELECT weaponid, 'offence', crmcd::TEXT FROM reports JOIN links USING (dr_no)
)
SELECT panel, item, count(*) AS reports, count(*) FILTER (weaponid <> 0) AS with_weapon
FROM items
WHERE item IS NOT NULL
GROUP BY ALL
