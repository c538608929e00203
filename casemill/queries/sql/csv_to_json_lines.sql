SELECT line_id, file_name, len(json_keys(object))::INT AS field_count,
    object ->> 'dr_no' AS dr_no, object ->> 'crm_cd_desc' AS crm_cd_desc,
    object ->> 'weapon_desc' AS weapon_desc, object AS json_line
FROM ({{shared/export_objects}})
