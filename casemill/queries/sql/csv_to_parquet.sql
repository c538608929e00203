SELECT {{shared/export_fields}}
FROM (
    SELECT
        coalesce(try_cast(regexp_extract(
            COLUMNS('^(dr_no|time_occ|area|rpt_dist_no|part_1_2|crm_cd_\d|vict_age|\w+_cd)$'),
            '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS BIGINT), 0) AS "\0",
        coalesce(try_cast(regexp_extract(COLUMNS('^(lat|lon)$'), {{shared/double_pattern}}, 1)
            AS DOUBLE), 0) AS "\0",
        {{shared/export_dates_and_text}}
    FROM ({{shared/csv_records}})
    WHERE field_count <= 28
)
