SELECT record_id, dr_no, time_occ, area, rpt_dist_no, part_1_2, crm_cd, victid, premis_cd,
    weapon_used_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4
FROM ({{clean_records}})
