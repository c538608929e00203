-- Every field of either feed, as text, from the JSON object `object`.
unnest(json_transform(object, '{
    "dr_no": "TEXT", "date_rptd": "TEXT", "date_occ": "TEXT", "time_occ": "TEXT", "area": "TEXT",
    "area_name": "TEXT", "rpt_dist_no": "TEXT", "part_1_2": "TEXT", "crm_cd": "TEXT",
    "crm_cd_desc": "TEXT", "mocodes": "TEXT", "victid": "TEXT", "vict_age": "TEXT",
    "vict_sex": "TEXT", "vict_descent": "TEXT", "premis_cd": "TEXT", "premis_desc": "TEXT",
    "weapon_used_cd": "TEXT", "weapon_desc": "TEXT", "status": "TEXT", "status_desc": "TEXT",
    "crm_cd_1": "TEXT", "crm_cd_2": "TEXT", "crm_cd_3": "TEXT", "crm_cd_4": "TEXT",
    "location": "TEXT", "cross_street": "TEXT", "lat": "TEXT", "lon": "TEXT"}'))
