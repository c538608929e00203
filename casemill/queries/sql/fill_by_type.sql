SELECT {{shared/export_fields}}
FROM (
    SELECT
        coalesce(COLUMNS('^(dr_no|time_occ|area|rpt_dist_no|part_1_2|crm_cd|vict_age)$'), 0) AS "\0",
        coalesce(nullif(COLUMNS('^(premis_cd|weapon_used_cd|crm_cd_\d)$')::TEXT, 'nan')::DOUBLE, 0)
            AS "\0",
        COLUMNS('^(date_\w+|area_name|\w+_desc|mocodes|vict_sex|vict_descent|status)$'),
        location, cross_street, lat, lon
    FROM typed_reports
)
