WITH accepted AS MATERIALIZED (SELECT * FROM ({{shared/cleaned_lines}}) WHERE dr_no <> 0),
refreshes AS (
    SELECT date_trunc('quarter', received_at)::DATE AS quarter_start, max(line_id) AS last_line
    FROM report_lines
    WHERE received_at IS NOT NULL
    GROUP BY ALL
)
SELECT quarter_start, panel, item, label, reports
FROM refreshes, LATERAL (
    WITH records AS (SELECT * FROM accepted WHERE seq <= last_line),
    {{shared/loaded_star}}
    FROM (
        WITH stored_reports AS (FROM reports),
        stored_report_crimes AS (FROM links),
        stored_areas AS (
            SELECT try_cast(row_key AS BIGINT) AS areaid, label AS areaname
            FROM members WHERE table_name = 'areas'
        ),
        stored_crimes AS (
            SELECT try_cast(row_key AS BIGINT) AS crmcd, label AS crmcddesc
            FROM members WHERE table_name = 'crimes'
        )
        SELECT 'top_crime_types' AS panel, crmcd::TEXT AS item, crmcddesc AS label, reports
        FROM ({{top_crime_types}})
        UNION ALL
        SELECT 'time_of_day_profile', hour::TEXT, dayperiod, reports FROM ({{time_of_day_profile}})
        UNION ALL
        SELECT 'area_ranking', areaid::TEXT, areaname, reports FROM ({{area_ranking}})
        UNION ALL
        SELECT 'category_trend', crmcd::TEXT, direction, reports FROM ({{category_trend}})
        UNION ALL
        SELECT 'period_trend', grain || ':' || period_start, change::TEXT, reports
        FROM ({{period_trend}})
        UNION ALL
        SELECT 'hotspots', cell_y || ':' || cell_x, position::TEXT, reports FROM ({{hotspots}})
    )
)
