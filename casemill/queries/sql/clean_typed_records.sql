WITH raw AS (
    SELECT line_id, {{shared/json_fields}} FROM (SELECT *, {{shared/json_object}} FROM victim_lines)
),
typed AS (
    SELECT line_id,
        coalesce(try_cast(regexp_extract(
            COLUMNS('^(dr_no|time_occ|area|rpt_dist_no|part_1_2|crm_cd|vict_age)$'),
            '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS BIGINT), 0) AS "\0",
        coalesce(try_cast(regexp_extract(COLUMNS('^(premis_cd|weapon_used_cd|crm_cd_\d)$'),
            {{shared/double_pattern}}, 1) AS DOUBLE), 0) AS "\0",
        try_cast(regexp_extract(COLUMNS('^(lat|lon)$'), {{shared/double_pattern}}, 1)
            AS DOUBLE) AS "\0",
        {{shared/export_dates_and_text}}
    FROM raw
)
SELECT line_id, {{shared/export_fields}}
FROM (
    SELECT * REPLACE (
        coalesce(vict_sex, 'unknown') AS vict_sex,
        coalesce(vict_descent, 'unknown') AS vict_descent,
        coalesce(mocodes, 'none') AS mocodes,
        coalesce(weapon_desc, 'none') AS weapon_desc,
        coalesce(cross_street, 'none') AS cross_street)
    FROM typed
)
