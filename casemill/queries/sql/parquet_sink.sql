SELECT {{shared/export_fields}}
FROM (
    SELECT * EXCLUDE (dr_no, time_occ, area, rpt_dist_no, part_1_2, crm_cd, vict_age),
        coalesce(COLUMNS('^(dr_no|time_occ|area|rpt_dist_no|part_1_2|crm_cd|vict_age)$'), 0) AS "\0"
    FROM ({{floats_to_longs}})
)
